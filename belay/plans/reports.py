"""Dashboard reports over the ledger, visits and teams.

Every report ends in a small aggregate (one row per period, category or
band); the heavy work before it is a scan with pushed filters and a
combinable aggregate.  Zero-filled series cross the few categories present
with a calendar of a bounded range by an equi-join on a constant key, never
by a cross join of data rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from belay import config
from belay.functions.dates import month_of
from belay.functions.money import MONEY, money_sum
from belay.functions.text import contains_any
from belay.plans.common import card_sales
from belay.plans.ledger import label_rows, stored_ledger
from belay.plans.memberships import team_reconciliation
from belay.plans.revenue import categorize
from belay.plans.visits import family_visits
from belay.sources.tables import read_table

PERIODS = {"day": "day", "week": "week", "month": "month"}


def _ledger(spark: SparkSession, base: str, start: dt.date | None = None,
            end: dt.date | None = None) -> DataFrame:
    rows = stored_ledger(spark, base)
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    return rows if end is None else rows.where(F.col("date") <= F.lit(end))


def revenue_by_period(spark: SparkSession, base: str, period: str = "week",
                      sources: tuple[str, ...] = ("card", "pos"), by_category: bool = True,
                      start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Revenue sum and count per day, week or month, overall or per category, for chosen sources.

    Without a range the whole history is read.
    """
    lg = _ledger(spark, base, start, end).where(F.col("data_source").isin(*sources))
    keys = [F.date_trunc(PERIODS[period], F.col("date")).cast("date").alias("period")]
    if by_category:
        keys.append(F.col("revenue_category"))
    return lg.groupBy(*keys).agg(money_sum(F.col("total_amount")).alias("revenue"),
                                 F.count(F.lit(1)).alias("transactions"))


def revenue_pivot(spark: SparkSession, base: str, dimension: str = "revenue_category",
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Revenue per month and category (or source, or sub-category), zero-filled, by default over all history.

    Long form: one row per (month, value) for every month of the range and
    every value seen in it.  The month calendar is bounded by the range and
    the value list by the labels present, so their product is small; both
    meet the aggregate through an equi-join on the month.
    """
    lg = _ledger(spark, base, start, end)
    m = lg.groupBy(month_of(F.col("date")).alias("month"), F.col(dimension).alias("value")).agg(
        money_sum(F.col("total_amount")).alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    first, last = F.coalesce(F.lit(start).cast("date"), F.min("month")), F.coalesce(F.lit(end).cast("date"), F.max("month"))
    months = m.agg(first.alias("first"), last.alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    months = months.select(month_of(F.col("month")).alias("month")).distinct().withColumn("_k", F.lit(1))
    values = m.select("value").distinct().withColumn("_k", F.lit(1))
    grid = F.broadcast(months).join(values, "_k").drop("_k")
    out = grid.join(m, ["month", "value"], "left")
    return out.select("month", F.col("value").alias(dimension),
                      F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
                      F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"))


def compare_periods(spark: SparkSession, base: str, early: tuple[dt.date, dt.date] = config.EARLY_PERIOD,
                    late: tuple[dt.date, dt.date] = config.LATE_PERIOD) -> DataFrame:
    """Monthly average revenue per category in two periods, with difference and percent change."""
    lg = _ledger(spark, base, early[0], late[1])

    def months_between(a: dt.date, b: dt.date) -> int:
        return (b.year - a.year) * 12 + b.month - a.month + 1

    def in_range(r: tuple[dt.date, dt.date]):
        return (F.col("date") >= F.lit(r[0])) & (F.col("date") <= F.lit(r[1]))

    g = lg.groupBy("revenue_category").agg(
        F.sum(F.when(in_range(early), F.col("total_amount"))).alias("_e"),
        F.sum(F.when(in_range(late), F.col("total_amount"))).alias("_l"))
    e = (F.coalesce("_e", F.lit(0)) / F.lit(months_between(*early))).cast(MONEY)
    la = (F.coalesce("_l", F.lit(0)) / F.lit(months_between(*late))).cast(MONEY)
    g = g.select("revenue_category", e.alias("early_monthly"), la.alias("late_monthly"))
    return g.withColumns({
        "difference": (F.col("late_monthly") - F.col("early_monthly")).cast(MONEY),
        "percent_change": F.when(F.col("early_monthly") != 0, F.lit(100.0) * (
            F.col("late_monthly") - F.col("early_monthly")).cast("double") / F.abs(F.col("early_monthly")).cast("double")),
    })


# Day-pass rows that are not regular passes: events, prepaid packs, spectators.
NON_REGULAR_PASS_WORDS = ("event", "prepaid", "spectator")


def day_pass_segments(spark: SparkSession, base: str) -> DataFrame:
    """Day-pass card sales as regular or not, with gear, youth and adult flags, per month."""
    s = categorize(card_sales(read_table(spark, base, "payment_intents"))).where(
        F.col("revenue_category") == "Day Pass")
    d = F.col("description")
    seg = s.select(month_of(F.col("date")).alias("month"), "amount",
                   (~contains_any(d, NON_REGULAR_PASS_WORDS)).alias("regular"),
                   contains_any(d, ("gear",)).alias("gear"),
                   contains_any(d, ("youth", "under 14")).alias("youth"),
                   contains_any(d, ("adult", "14 and up")).alias("adult"))
    return seg.groupBy("month", "regular").agg(
        F.count(F.lit(1)).alias("passes"), money_sum(F.col("amount")).alias("revenue"),
        F.count_if("gear").alias("with_gear"), F.count_if("youth").alias("youth"),
        F.count_if("adult").alias("adult"))


DAY_PASS_SEGMENTS_SQL = """
WITH s AS (SELECT DISTINCT ON (id) id, to_timestamp(created)::DATE AS d, (amount_received::DECIMAL(18,2)/100)::DECIMAL(18,2) AS amount,
                  coalesce(description, '') AS description, lower(coalesce(description, '')) AS t
           FROM payment_intents WHERE status = 'succeeded' AND livemode),
c AS (SELECT * FROM s WHERE contains(t, 'day pass')
      OR (NOT contains(t, 'team dues') AND contains(t, 'entry pass'))
      OR (NOT contains(t, 'team dues') AND NOT contains(t, 'initial payment') AND NOT contains(t, 'renewal payment')
          AND NOT contains(t, 'membership renewal') AND NOT contains(t, 'new membership') AND NOT contains(t, 'fitness')
          AND NOT contains(t, 'transformation') AND NOT contains(t, 'climbing technique') AND NOT contains(t, 'competition quality')
          AND NOT contains(t, 'comp') AND NOT contains(t, 'class') AND NOT contains(t, 'camp') AND NOT contains(t, 'event')
          AND NOT contains(t, 'birthday') AND NOT contains(t, 'retreat')
          AND (contains(t, 'pass') OR (NOT contains(t, 'booking') AND contains(t, 'gear upgrade')))))
SELECT date_trunc('month', d)::DATE AS month,
       NOT (contains(t, 'event') OR contains(t, 'prepaid') OR contains(t, 'spectator')) AS regular,
       count(*) AS passes, coalesce(sum(amount), 0)::DECIMAL(18,2) AS revenue,
       count(*) FILTER (WHERE contains(t, 'gear')) AS with_gear,
       count(*) FILTER (WHERE contains(t, 'youth') OR contains(t, 'under 14')) AS youth,
       count(*) FILTER (WHERE contains(t, 'adult') OR contains(t, '14 and up')) AS adult
FROM c GROUP BY ALL
"""


def top_revenue_categories(spark: SparkSession, base: str, n: int = 5,
                           start: dt.date = config.YEAR_START, end: dt.date = config.YEAR_END) -> DataFrame:
    """The ``n`` categories with the largest positive ledger revenue in the range."""
    lg = _ledger(spark, base, start, end)
    g = lg.groupBy("revenue_category").agg(money_sum(F.col("total_amount")).alias("revenue")) \
        .where(F.col("revenue") > 0)
    order = [F.col("revenue").desc(), F.col("revenue_category")]
    top = g.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "revenue_category", "revenue")


def camp_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Camp purchases per session label and month, from the ledger labels."""
    s = categorize(card_sales(read_table(spark, base, "payment_intents")))
    s = label_rows(s.withColumnRenamed("amount", "total_amount")).where(F.col("sub_category") == "camps")
    return s.groupBy(month_of(F.col("date")).alias("month"),
                     F.coalesce(F.lower("sub_category_detail"), F.lit("unlabelled")).alias("session")).agg(
        F.count(F.lit(1)).alias("purchases"), money_sum(F.col("total_amount")).alias("revenue"))


def team_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per team level: members, count and share with and without a climbing plan, mean dues."""
    r = team_reconciliation(spark, base)
    g = r.groupBy("team_type").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if("has_climbing_membership").alias("with_plan"),
        F.count_if(~F.col("has_climbing_membership")).alias("without_plan"),
        F.avg("team_cost").cast("double").alias("mean_dues"))
    return g.withColumns({
        "with_plan_pct": F.lit(100.0) * F.col("with_plan") / F.col("members"),
        "without_plan_pct": F.lit(100.0) * F.col("without_plan") / F.col("members"),
    })


def family_visit_summary(spark: SparkSession, base: str) -> DataFrame:
    """How many (last name, date) groups of day-pass visitors have each size, per month."""
    f = family_visits(spark, base)
    groups = f.groupBy("last_name", "visit_date").agg(F.max("group_size").alias("size"))
    by_size = groups.groupBy(month_of(F.col("visit_date")).alias("month"), "size").agg(
        F.count(F.lit(1)).alias("groups"), F.countDistinct("last_name").alias("last_names"))
    return by_size
