"""The categorized revenue ledger and the audits built on it.

The ledger is one table of card sales, card refunds and point-of-sale lines.
Every row carries a revenue category, plan tags, a sub-category label, a
day-pass count and its fitness amount.  Refunds take the category of the
sale they are linked to; refunds with no linked sale are spread over the
categories in proportion to the linked ones (or to revenue when none are
linked).  The daily build replaces a date range of the stored ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from belay import config
from belay.functions.dates import month_of
from belay.functions.money import MONEY, money_sum, pre_tax
from belay.functions.text import contains_any, first_match, last_match
from belay.operators.dedupe import latest_per_key
from belay.operators.spread import spread_by_share
from belay.plans.common import card_sales, succeeded_refunds
from belay.plans.revenue import categorize, link_refunds, pos_sale_rows
from belay.sources.parts import read_parts, write_parts
from belay.sources.sinks import keep_snapshot, warehouse
from belay.sources.tables import read_table

# Plan size of a payment: the first keyword its description contains.
SIZE_RULES = (
    ("duo", "Duo"),
    ("solo", "Solo"),
    ("family", "Family"),
    ("corporate", "Corporate"),
)
# Billing frequency of a payment: the first keyword its description contains.
FREQUENCY_RULES = (
    ("annual", "Annual"),
    ("weekly", "weekly"),
    ("monthly", "Monthly"),
    ("founders", "monthly"),
)
FOUNDER_WORDS = ("founder",)
FREE_MEMBERSHIP_WORDS = ("staff",)

# Day-pass labels: keyword and label; when several occur the last one wins.
DAY_PASS_AGE_LABELS = (
    ("youth", "youth"),
    ("under 14", "youth"),
    ("adult", "adult"),
    ("14 and up", "adult"),
    ("customer", "discounted day pass"),
    ("discounted day pass", "discounted day pass"),
    ("5 climb", "punch pass"),
    ("mid-day", "mid-day"),
    ("ladies night pass", "discounted day pass"),
    ("pj pass", "discounted day pass"),
    ("7 day pass", "7 day pass"),
    ("spectator day pass", "spectator day pass"),
)
DAY_PASS_GEAR_LABELS = (
    ("gear upgrade", "gear upgrade"),
    ("with gear", "with gear"),
)
# Birthday payments: description pattern and payment stage (last match wins).
BIRTHDAY_STAGES = (
    ("Birthday Party- non-member", "second payment"),
    ("Birthday Party- Member", "second payment"),
    ("Birthday Party- additional participant", "second payment"),
    ("2 Hour Birthday", "initial payment"),
    ("Birthday Party Rental- 2 hours", "initial payment"),
)
# Fitness classes: description pattern and label (last match wins).
FITNESS_LABELS = (
    ("HYROX CLASS", "hyrox"),
    ("week transformation", "transformation"),
)
CAMP_SESSION = r"(?i)(summer camp (?:session \d+|bonus week))"
# Fitness share of a payment that mentions fitness as an add-on.
FITNESS_ADDON = "28.00"
FITNESS_ADDON_ABOVE = 60

LEDGER_COLUMNS = [
    "transaction_id", "date", "description", "name", "total_amount", "pre_tax_amount", "tax_amount",
    "data_source", "revenue_category", "membership_size", "membership_freq", "is_founder",
    "is_free_membership", "sub_category", "sub_category_detail", "day_pass_count", "fitness_amount",
    "linked_sale_id",
]


# ---------------------------------------------------------------- labels

def _event_label(description: Column) -> Column:
    """Letters and spaces after the first colon (or of the whole text), lower-cased."""
    colon = F.instr(description, ":")
    after = F.when(colon > 0, description.substr(colon + F.lit(1), F.length(description))).otherwise(description)
    letters = F.regexp_replace(after, r"[^A-Za-z\s]", "")
    return F.lower(F.regexp_replace(letters, r"^\s+|\s+$", ""))


def label_rows(df: DataFrame) -> DataFrame:
    """Plan tags, sub-category, day-pass count and fitness amount of ledger rows.

    Needs ``description``, ``name``, ``revenue_category`` and
    ``total_amount``; a ``quantity`` column, when present, is the day-pass
    count.  Later steps win over earlier ones: camps, then birthday stage,
    then fitness class, then the day-pass label; events and programming
    left blank take their own label, Retail the first four words of the name.
    """
    desc = F.coalesce(F.col("description"), F.lit(""))
    category = F.col("revenue_category")
    camp = contains_any(desc, ("summer camp",))
    birthday = last_match(desc, BIRTHDAY_STAGES, None)
    fitness = last_match(desc, FITNESS_LABELS, None)
    age = last_match(desc, DAY_PASS_AGE_LABELS, "")
    gear = last_match(desc, DAY_PASS_GEAR_LABELS, "")
    is_day_pass = contains_any(category, ("day pass",))
    camp_detail = F.regexp_extract(desc, CAMP_SESSION, 1)

    sub = (F.when(is_day_pass, F.trim(F.concat(age, F.lit(" "), gear)))
           .when(fitness.isNotNull(), F.lit("fitness"))
           .when(birthday.isNotNull(), F.lit("birthday"))
           .when(camp, F.lit("camps")).otherwise(F.lit("")))
    detail = (F.when(fitness.isNotNull(), fitness).when(birthday.isNotNull(), birthday)
              .when(camp, F.when(camp_detail != "", camp_detail)).otherwise(F.lit("")))
    out = df.withColumns({
        "membership_size": first_match(desc, SIZE_RULES, None),
        "membership_freq": first_match(desc, FREQUENCY_RULES, None),
        "is_founder": contains_any(desc, FOUNDER_WORDS),
        "is_free_membership": contains_any(desc, FREE_MEMBERSHIP_WORDS),
        "sub_category": sub,
        "sub_category_detail": detail,
    })
    blank = F.col("sub_category") == ""
    words = F.split(F.regexp_replace(F.coalesce(F.col("name"), F.lit("")), r"^\s+|\s+$", ""), r"\s+")
    out = out.withColumn("sub_category", F.when(
        blank & F.lower(category).isin("event booking", "programming"), _event_label(desc))
        .when(blank & (category == "Retail"), F.array_join(F.slice(words, 1, 4), " "))
        .otherwise(F.col("sub_category")))

    quantity = F.col("quantity") if "quantity" in df.columns else F.lit(None).cast("int")
    total = F.col("total_amount")
    fitness_class = F.col("sub_category") == "fitness"
    fitness_only = contains_any(desc, ("fitness only", "fitness-only"))
    addon = contains_any(desc, ("fitness",))
    fitness_amount = (F.when(fitness_class | fitness_only, total)
                      .when(addon & (total > FITNESS_ADDON_ABOVE), F.lit(FITNESS_ADDON).cast(MONEY))
                      .when(addon & (total > 0), total)
                      .otherwise(F.lit(0).cast(MONEY)))
    return out.withColumns({
        "day_pass_count": F.when(category == "Day Pass", F.coalesce(quantity, F.lit(1))).otherwise(F.lit(0)),
        "fitness_amount": fitness_amount.cast(MONEY),
    })


def subcategory_labels(spark: SparkSession, base: str) -> DataFrame:
    """Card sales with category, plan tags, sub-category and add-on amounts."""
    s = categorize(card_sales(read_table(spark, base, "payment_intents")))
    s = label_rows(s.withColumnRenamed("amount", "total_amount"))
    return s.select("transaction_id", "date", "description", "name", "total_amount", "revenue_category",
                    "membership_size", "membership_freq", "is_founder", "is_free_membership",
                    "sub_category", "sub_category_detail", "day_pass_count", "fitness_amount")


# ---------------------------------------------------------------- refunds

def spread_unlinked_refunds(refunds: DataFrame, sales: DataFrame) -> DataFrame:
    """Categories for refunds that no sale was linked to.

    ``refunds`` holds ``refund_id``, ``refund_date``, ``amount`` and the
    ``linked_category`` (null when unlinked); ``sales`` the categorized card
    sales.  Unlinked refund i of n (taken in order of day, then id) gets the
    first category, alphabetically, whose cumulative share exceeds i / n.
    Shares are counts of linked refunds per category, or positive card
    revenue per category when no refund is linked.
    """
    linked = refunds.where(F.col("linked_category").isNotNull()) \
        .groupBy(F.col("linked_category").alias("category")).agg(F.count(F.lit(1)).cast(MONEY).alias("weight"))
    revenue = sales.where(F.col("amount") > 0).groupBy(F.col("revenue_category").alias("category")) \
        .agg(F.sum("amount").cast(MONEY).alias("weight"))
    has_linked = linked.limit(1).count() > 0
    shares = linked if has_linked else revenue
    unlinked = refunds.where(F.col("linked_category").isNull())
    spread = spread_by_share(unlinked, "refund_id", "refund_date", shares, "category", "weight")
    return spread.withColumns({
        "spread_category": F.col("category"),
        "basis": F.lit("linked refunds" if has_linked else "revenue"),
    }).drop("category")


def unmatched_refund_spread(spark: SparkSession, base: str) -> DataFrame:
    """Refunds with no earlier sale of their amount, spread over categories."""
    sales = categorize(card_sales(read_table(spark, base, "payment_intents")))
    refunds = succeeded_refunds(read_table(spark, base, "card_refunds"))
    links = link_refunds(refunds, sales)
    spread = spread_unlinked_refunds(links, sales)
    return spread.select("refund_id", "refund_date", "amount", F.col("spread_category").alias("revenue_category"),
                         "basis")


# ---------------------------------------------------------------- ledger build

def _epoch(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def ledger_rows(intents: DataFrame, refunds: DataFrame, payments: DataFrame, orders: DataFrame,
                start: dt.date | None = None, end: dt.date | None = None, lookback_days: int = 7) -> DataFrame:
    """Ledger rows of the landed tables, optionally only those dated in [start, end].

    Range limits on the epoch column of sales are pushed to the Parquet scan.
    Refunds take their categories from the whole history, so they are the
    same in a range as in a full build.
    """
    all_sales = categorize(card_sales(intents))
    if start is not None:
        intents = intents.where(F.col("created") >= _epoch(start))
    if end is not None:
        intents = intents.where(F.col("created") < _epoch(end + dt.timedelta(days=1)))

    sales = categorize(card_sales(intents))
    card = sales.select(
        "transaction_id", "date", "description", "name", F.col("amount").alias("total_amount"),
        pre_tax(F.col("amount")).alias("pre_tax_amount"),
        (F.col("amount") - pre_tax(F.col("amount"))).cast(MONEY).alias("tax_amount"),
        F.lit("card").alias("data_source"), "revenue_category", F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("string").alias("linked_sale_id"), F.lit(None).cast("string").alias("_refund_label"))

    r = succeeded_refunds(refunds)
    links = link_refunds(r, all_sales, lookback_days)
    spread = spread_unlinked_refunds(links, all_sales).select("refund_id", "spread_category", "basis")
    links = links.join(spread, "refund_id", "left")
    neg = (-F.col("amount")).cast(MONEY)
    fuzzy = F.coalesce(F.col("n_candidates"), F.lit(0)) > 1
    category = F.coalesce("linked_category", "spread_category", F.lit("Refund"))
    refund_label = (F.when(F.col("linked_category").isNotNull(),
                           F.concat(F.lit("Refund - "), F.col("linked_category"),
                                    F.when(fuzzy, F.lit(" (fuzzy match)")).otherwise(F.lit(""))))
                    .when(F.col("spread_category").isNotNull(),
                          F.concat(F.lit("Refund - "), F.col("spread_category"),
                                   F.when(F.col("basis") == "revenue", F.lit(" (revenue-based)"))
                                   .otherwise(F.lit(" (estimated)"))))
                    .otherwise(F.lit("Refund - Unmatched")))
    refund_rows = links.select(
        F.concat(F.lit("refund_"), F.col("refund_id")).alias("transaction_id"), F.col("refund_date").alias("date"),
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("name"),
        neg.alias("total_amount"), pre_tax(neg).alias("pre_tax_amount"), (neg - pre_tax(neg)).cast(MONEY).alias("tax_amount"),
        F.lit("card").alias("data_source"), category.alias("revenue_category"),
        F.lit(None).cast("int").alias("quantity"), "linked_sale_id", refund_label.alias("_refund_label"))

    pos = pos_sale_rows(payments, orders)
    if start is not None:
        pos = pos.where(F.col("date") >= F.lit(start))
    if end is not None:
        pos = pos.where(F.col("date") <= F.lit(end))
    pos = categorize(pos.withColumn("_text", F.concat_ws(" ", "item_name", "description")), text="_text")
    # A line's tax in proportion to the part of its total that was paid.
    total = F.col("total_amount")
    tax = F.coalesce(F.when(F.col("line_total") != 0, F.bround(total * F.col("line_tax") / F.col("line_total"), 2)),
                     total - pre_tax(total)).cast(MONEY)
    pos_rows = pos.select(
        "transaction_id", "date", "description", F.col("item_name").alias("name"), "total_amount",
        (total - tax).cast(MONEY).alias("pre_tax_amount"), tax.alias("tax_amount"),
        "data_source", "revenue_category", "quantity",
        F.lit(None).cast("string").alias("linked_sale_id"), F.lit(None).cast("string").alias("_refund_label"))

    rows = card.unionByName(refund_rows).unionByName(pos_rows)
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end))
    labelled = label_rows(rows)
    labelled = labelled.withColumn(
        "sub_category", F.coalesce(F.col("_refund_label"), F.col("sub_category")))
    return labelled.select(*LEDGER_COLUMNS)


def _landed(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base, "payment_intents"), read_table(spark, base, "card_refunds"),
            read_table(spark, base, "pos_payments"), read_table(spark, base, "pos_orders"))


def merge_date_range(stored: DataFrame, fresh: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Stored rows outside [start, end] plus the fresh rows, first row per (id, date).

    Stored rows come first, so a fresh row never replaces a stored row of
    the same id and date; copies within the fresh rows collapse to one.
    """
    keep = stored.where((F.col("date") < F.lit(start)) | (F.col("date") > F.lit(end))) \
        .withColumn("_order", F.lit(0))
    new = fresh.withColumn("_order", F.lit(1))
    both = keep.unionByName(new)
    return latest_per_key(both, ["transaction_id", "date"], ["_order"], newest=False).drop("_order")


def ledger_date_range_merge(spark: SparkSession, base: str, start: dt.date | None = None,
                            end: dt.date = config.AS_OF_DATE, days: int = 2,
                            out: str | None = None) -> DataFrame:
    """Replace [start, end] of the stored ledger with rows freshly built from the landed tables.

    ``start`` defaults to ``days`` days before ``end``.  When no ledger is
    stored yet under ``out`` (or the warehouse), the whole history is built
    and stored first.  Only the months of the range are read and written;
    the whole ledger is returned.
    """
    start = start or (end - dt.timedelta(days=days))
    root = out.rstrip("/") if out else warehouse(spark, base)
    stored_ledger(spark, base, out)
    first, last = start.year * 12 + start.month - 1, end.year * 12 + end.month - 1
    months = [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(first, last + 1)]
    stored = read_parts(spark, root, "ledger", months).select(*LEDGER_COLUMNS)
    fresh = ledger_rows(*_landed(spark, base), start=start, end=end)
    write_parts(merge_date_range(stored, fresh, start, end).select(*LEDGER_COLUMNS), root, "ledger", _month(), replaced=months)
    merged = read_parts(spark, root, "ledger").select(*LEDGER_COLUMNS)
    keep_snapshot(merged, root, "ledger", end)
    return merged


def _month() -> Column:
    return F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("none"))


def ledger_build(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE,
                 out: str | None = None) -> DataFrame:
    """Full build of the categorized ledger, stored by month in place of the one before.

    Card sales, refunds (linked or spread) and point-of-sale lines are
    unioned in one plan; on the first day of a month a dated snapshot is
    kept as well.
    """
    root = out.rstrip("/") if out else warehouse(spark, base)
    write_parts(ledger_rows(*_landed(spark, base)).select(*LEDGER_COLUMNS), root, "ledger", _month())
    built = read_parts(spark, root, "ledger").select(*LEDGER_COLUMNS)
    keep_snapshot(built, root, "ledger", as_of)
    return built


def stored_ledger(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The stored ledger, which is built first if there is none yet."""
    stored = read_parts(spark, out.rstrip("/") if out else warehouse(spark, base), "ledger")
    return ledger_build(spark, base, out=out) if stored is None else stored.select(*LEDGER_COLUMNS)


# ---------------------------------------------------------------- audits

def payment_gap_audit(spark: SparkSession, base: str, zone: str = config.BUSINESS_ZONE) -> DataFrame:
    """Per month, the gap between requested and recorded card revenue and its likely causes.

    expected sums the requested amounts of succeeded live payments dated in
    the month (UTC); recorded sums amounts received less succeeded refunds.
    Candidate causes: refunds, partial captures (requested minus received),
    uncaptured and disputed charges, and boundary sales whose business-zone
    month differs from their UTC month (net of those moved in).  Processing
    fees are not in the landed payments, so they are not a candidate.  The
    causes are ranked by how close each comes to the gap.
    """
    intents = read_table(spark, base, "payment_intents")
    live = intents.where((F.col("status") == "succeeded") & F.col("livemode")).dropDuplicates(["id"])
    ts = F.timestamp_seconds("created")
    utc_month = month_of(F.to_date(ts))
    local_month = month_of(F.to_date(F.from_utc_timestamp(ts, zone)))
    cents = (F.col("amount").cast("decimal(20,0)") / 100).cast(MONEY)
    received = (F.col("amount_received").cast("decimal(20,0)") / 100).cast(MONEY)
    s = live.select(
        utc_month.alias("month"), local_month.alias("local_month"), cents.alias("requested"),
        received.alias("received"),
        F.coalesce(F.col("latest_charge.captured"), F.lit(True)).alias("captured"),
        F.coalesce(F.col("latest_charge.disputed"), F.lit(False)).alias("disputed"))
    out_of_month = s.where(F.col("month") != F.col("local_month"))
    moved_out = out_of_month.groupBy("month").agg(money_sum(F.col("received")).alias("moved_out"))
    moved_in = out_of_month.groupBy(F.col("local_month").alias("month")).agg(money_sum(F.col("received")).alias("moved_in"))
    per_month = s.groupBy("month").agg(
        money_sum(F.col("requested")).alias("expected"),
        money_sum(F.col("received")).alias("received"),
        money_sum(F.when(F.col("received") < F.col("requested"), F.col("requested") - F.col("received")))
        .alias("partial_captures"),
        money_sum(F.when(~F.col("captured"), F.col("requested"))).alias("uncaptured"),
        money_sum(F.when(F.col("disputed"), F.col("requested"))).alias("disputed"))
    refunds = succeeded_refunds(read_table(spark, base, "card_refunds")) \
        .groupBy(month_of(F.col("date")).alias("month")).agg(money_sum(F.col("amount")).alias("refunds"))
    m = per_month.join(refunds, "month", "full").join(moved_out, "month", "left").join(moved_in, "month", "left")
    zero = F.lit(0).cast(MONEY)
    m = m.select(
        "month", F.coalesce("expected", zero).alias("expected"),
        (F.coalesce("received", zero) - F.coalesce("refunds", zero)).cast(MONEY).alias("recorded"),
        F.coalesce("refunds", zero).alias("refunds"),
        F.coalesce("partial_captures", zero).alias("partial_captures"),
        F.coalesce("uncaptured", zero).alias("uncaptured"),
        F.coalesce("disputed", zero).alias("disputed"),
        (F.coalesce("moved_out", zero) - F.coalesce("moved_in", zero)).cast(MONEY).alias("boundary_days"))
    m = m.withColumn("gap", (F.col("expected") - F.col("recorded")).cast(MONEY))
    causes = ["refunds", "partial_captures", "uncaptured", "disputed", "boundary_days"]
    long = m.select("month", "expected", "recorded", "gap", F.explode(F.array(*[
        F.struct(F.lit(c).alias("cause"), F.col(c).alias("amount")) for c in causes])).alias("c"))
    long = long.select("month", "expected", "recorded", "gap", "c.cause", "c.amount",
                       F.abs(F.col("c.amount") - F.col("gap")).cast(MONEY).alias("distance"))
    w = Window.partitionBy("month").orderBy("distance", "cause")
    return long.withColumn("rank", F.row_number().over(w))


def expected_vs_collected(spark: SparkSession, base: str, start: dt.date = config.YEAR_START,
                          end: dt.date = config.YEAR_END) -> DataFrame:
    """Per month of [start, end]: summed billing of plans active in it against membership revenue.

    A plan counts for a month when it is ACT and its dates overlap the
    month (a null end is open); expected is the sum of their
    ``billing_amount``.  Collected sums card sales in the month whose
    category names a membership.
    """
    months = spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month")) \
        .select(month_of(F.col("month")).alias("month")).distinct()
    c = read_table(spark, base, "contracts").where(F.col("status") == "ACT").select(
        "membership_id", "start_date", "end_date", "billing_amount")
    c = c.where(F.col("start_date").isNotNull())
    first_month = month_of(F.greatest(F.col("start_date"), F.lit(start)))
    last_month = month_of(F.least(F.coalesce(F.col("end_date"), F.lit(end)), F.lit(end)))
    per_plan = c.where(first_month <= last_month).select(
        "billing_amount", F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    expected = per_plan.groupBy("month").agg(F.count(F.lit(1)).alias("active_plans"),
                                             money_sum(F.col("billing_amount")).alias("expected"))
    sales = categorize(card_sales(read_table(spark, base, "payment_intents")))
    sales = sales.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))
                        & F.lower(F.col("revenue_category")).contains("membership"))
    collected = sales.groupBy(month_of(F.col("date")).alias("month")).agg(
        money_sum(F.col("amount")).alias("collected"), F.count(F.lit(1)).alias("payments"))
    m = months.join(expected, "month", "left").join(collected, "month", "left")
    zero = F.lit(0).cast(MONEY)
    m = m.select("month", F.coalesce("active_plans", F.lit(0)).cast("bigint").alias("active_plans"),
                 F.coalesce("expected", zero).alias("expected"),
                 F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                 F.coalesce("collected", zero).alias("collected"))
    return m.withColumns({
        "shortfall": (F.col("expected") - F.col("collected")).cast(MONEY),
        "collected_rate": F.when(F.col("expected") > 0,
                                 F.lit(100.0) * F.col("collected").cast("double") / F.col("expected").cast("double")),
    })


EXPECTED_VS_COLLECTED_SQL = """
WITH months AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
c AS (SELECT * FROM contracts WHERE status = 'ACT' AND start_date IS NOT NULL),
e AS (SELECT m.month, count(*) AS active_plans, sum(billing_amount) AS expected
      FROM months m JOIN c ON c.start_date <= last_day(m.month) AND (c.end_date IS NULL OR c.end_date >= m.month)
      GROUP BY m.month),
s AS (SELECT DISTINCT ON (id) id, to_timestamp(created)::DATE AS d, (amount_received::DECIMAL(18,2)/100)::DECIMAL(18,2) AS amount,
             lower(coalesce(description, '')) AS t
      FROM payment_intents WHERE status = 'succeeded' AND livemode),
k AS (SELECT d, amount FROM s
      WHERE d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
        AND NOT contains(t, 'day pass') AND NOT contains(t, 'team dues') AND NOT contains(t, 'entry pass')
        AND (contains(t, 'initial payment') OR contains(t, 'renewal payment') OR contains(t, 'membership renewal')
             OR contains(t, 'new membership'))),
col AS (SELECT date_trunc('month', d)::DATE AS month, sum(amount) AS collected, count(*) AS payments FROM k GROUP BY 1)
SELECT m.month, coalesce(e.active_plans, 0)::BIGINT AS active_plans, coalesce(e.expected, 0)::DECIMAL(18,2) AS expected,
       coalesce(col.payments, 0)::BIGINT AS payments, coalesce(col.collected, 0)::DECIMAL(18,2) AS collected,
       (coalesce(e.expected, 0) - coalesce(col.collected, 0))::DECIMAL(18,2) AS shortfall,
       CASE WHEN coalesce(e.expected, 0) > 0 THEN 100.0 * coalesce(col.collected, 0)::DOUBLE / e.expected::DOUBLE END AS collected_rate
FROM months m LEFT JOIN e USING (month) LEFT JOIN col USING (month)
"""
