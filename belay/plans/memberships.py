"""Membership contracts: features, rosters, counts over time and member health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from belay import config
from belay.functions.dates import elapsed_days, midnight, month_of
from belay.functions.money import MONEY, money_sum
from belay.functions.text import contains_any
from belay.operators.intervals import active_counts_by_day
from belay.plans.common import checkins
from belay.sources.sinks import store
from belay.sources.tables import read_table

# Plan features are keyword tests on the lower-cased plan name.
FEATURE_KEYWORDS = {
    "is_founder": ("founder",),
    "is_college": ("college",),
    "is_corporate": ("corporate", "founders business"),
    "is_mid_day": ("mid-day", "mid day"),
    "is_fitness_only": ("fitness only", "fitness-only"),
    "is_team_dues": ("team dues", "team-dues"),
    "is_staff": ("staff",),
    "is_promo": ("90 for 90",),
}
# Interval codes to billing frequency.
INTERVAL_FREQUENCY = {"BWK": "bi_weekly", "MON": "monthly", "YRL": "annual", "YEA": "annual",
                      "3MO": "prepaid_3mo", "6MO": "prepaid_6mo", "12MO": "prepaid_12mo"}
FEATURE_COLUMNS = ["frequency", "size", "is_founder", "is_college", "is_corporate", "is_mid_day",
                   "is_fitness_only", "has_fitness_addon", "is_team_dues", "is_staff", "is_promo",
                   "is_not_in_special"]


def plan_size(name: Column) -> Column:
    n = F.lower(name)
    return (F.when(n.contains("family"), "family").when(n.contains("duo"), "duo")
            .when(contains_any(name, FEATURE_KEYWORDS["is_corporate"]), "corporate")
            .otherwise("solo"))


def plan_frequency(name: Column, interval: Column) -> Column:
    code = F.upper(interval)
    expr = (F.when(contains_any(name, ("3 month", "3-month", "90 for 90")), "prepaid_3mo")
            .when(contains_any(name, ("6 month", "6-month")), "prepaid_6mo")
            .when(contains_any(name, ("12 month", "12-month")), "prepaid_12mo")
            .when(contains_any(name, FEATURE_KEYWORDS["is_mid_day"] + FEATURE_KEYWORDS["is_staff"]),
                  "bi_weekly"))
    for k, v in INTERVAL_FREQUENCY.items():
        expr = expr.when(code == k, v)
    return expr.otherwise("unknown")


def with_features(df: DataFrame, name: str = "name", interval: str = "interval") -> DataFrame:
    """Add frequency, size and the name-keyword flags of a plan."""
    nm = F.col(name)
    flags = {k: contains_any(nm, v) for k, v in FEATURE_KEYWORDS.items()}
    flags["has_fitness_addon"] = contains_any(nm, ("fitness",)) & ~flags["is_fitness_only"]
    special = None
    for k in ("is_founder", "is_college", "is_corporate", "is_mid_day", "is_fitness_only",
              "has_fitness_addon", "is_team_dues", "is_staff", "is_promo"):
        special = flags[k] if special is None else (special | flags[k])
    flags["is_not_in_special"] = ~special
    out = df.withColumns({"frequency": plan_frequency(nm, F.col(interval)), "size": plan_size(nm)})
    return out.withColumns({k: flags[k] for k in FEATURE_COLUMNS[2:]})


def valid_contracts(contracts: DataFrame) -> DataFrame:
    return contracts.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())


def memberships_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Contracts with plan features; contracts lacking a start or end date are set aside.

    The set-aside rows are written to ``memberships_rejected``, to be fixed at
    the source, and their number to ``memberships_rejected_count``.
    """
    c = read_table(spark, base, "contracts")
    rejected = store(c.where(F.col("start_date").isNull() | F.col("end_date").isNull())
                     .select("membership_id", "owner_id", "name", "start_date", "end_date"),
                     "memberships_rejected", out)
    store(rejected.agg(F.count("*").alias("contracts"), F.count_if(F.col("start_date").isNull()).alias("without_start"),
                       F.count_if(F.col("end_date").isNull()).alias("without_end")), "memberships_rejected_count", out)
    m = with_features(valid_contracts(c)).select(
        "membership_id", "owner_id", "name", "start_date", "end_date", "status", "billing_amount",
        *FEATURE_COLUMNS)
    return store(m, "memberships", out)


_FEATURES_SQL = """
  CASE WHEN contains(lower(name), 'family') THEN 'family' WHEN contains(lower(name), 'duo') THEN 'duo'
       WHEN contains(lower(name), 'corporate') OR contains(lower(name), 'founders business') THEN 'corporate'
       ELSE 'solo' END AS size,
  CASE WHEN contains(lower(name), '3 month') OR contains(lower(name), '3-month') OR contains(lower(name), '90 for 90') THEN 'prepaid_3mo'
       WHEN contains(lower(name), '6 month') OR contains(lower(name), '6-month') THEN 'prepaid_6mo'
       WHEN contains(lower(name), '12 month') OR contains(lower(name), '12-month') THEN 'prepaid_12mo'
       WHEN contains(lower(name), 'mid-day') OR contains(lower(name), 'mid day') OR contains(lower(name), 'staff') THEN 'bi_weekly'
       WHEN upper(interval) = 'BWK' THEN 'bi_weekly' WHEN upper(interval) = 'MON' THEN 'monthly'
       WHEN upper(interval) IN ('YRL', 'YEA') THEN 'annual' WHEN upper(interval) = '3MO' THEN 'prepaid_3mo'
       WHEN upper(interval) = '6MO' THEN 'prepaid_6mo' WHEN upper(interval) = '12MO' THEN 'prepaid_12mo'
       ELSE 'unknown' END AS frequency"""

MEMBERSHIPS_INGEST_SQL = """
WITH f AS (SELECT *, lower(name) AS n FROM contracts WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
g AS (SELECT *, contains(n, 'founder') AS is_founder, contains(n, 'college') AS is_college,
             contains(n, 'corporate') OR contains(n, 'founders business') AS is_corporate,
             contains(n, 'mid-day') OR contains(n, 'mid day') AS is_mid_day,
             contains(n, 'fitness only') OR contains(n, 'fitness-only') AS is_fitness_only,
             contains(n, 'team dues') OR contains(n, 'team-dues') AS is_team_dues,
             contains(n, 'staff') AS is_staff, contains(n, '90 for 90') AS is_promo, """ + _FEATURES_SQL + """
      FROM f),
h AS (SELECT *, contains(n, 'fitness') AND NOT is_fitness_only AS has_fitness_addon FROM g)
SELECT membership_id, owner_id, name, start_date, end_date, status, billing_amount, frequency, size,
       is_founder, is_college, is_corporate, is_mid_day, is_fitness_only, has_fitness_addon, is_team_dues,
       is_staff, is_promo,
       NOT (is_founder OR is_college OR is_corporate OR is_mid_day OR is_fitness_only OR has_fitness_addon
            OR is_team_dues OR is_staff OR is_promo) AS is_not_in_special
FROM h
"""


def roster(contracts: DataFrame) -> DataFrame:
    """One row per person listed on a contract (``all_customers`` exploded)."""
    return contracts.select("*", F.explode("all_customers").alias("m")).select(
        F.col("m.member_id").alias("member_id"), "membership_id", "membership_type_id",
        F.col("m.customer_id").alias("customer_id"),
        F.col("m.first_name").alias("member_first_name"),
        F.col("m.last_name").alias("member_last_name"),
        F.col("m.birthday").alias("birthday"),
        "owner_id", "name", "start_date", "end_date", "status", "billing_amount", "interval")


def roster_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-person roster of contracts with both dates, stored as the members table."""
    r = roster(valid_contracts(read_table(spark, base, "contracts")))
    r = r.select("member_id", "membership_id", "membership_type_id", "customer_id",
                 "member_first_name", "member_last_name", "birthday", "name", "start_date",
                 "end_date", "status", "billing_amount",
                 (F.col("customer_id") == F.col("owner_id")).alias("is_owner"))
    return store(r, "members", out)


ROSTER_INGEST_SQL = """
WITH c AS (SELECT *, unnest(all_customers) AS m FROM contracts WHERE start_date IS NOT NULL AND end_date IS NOT NULL)
SELECT m.member_id AS member_id, membership_id, membership_type_id, m.customer_id AS customer_id,
       m.first_name AS member_first_name, m.last_name AS member_last_name, m.birthday AS birthday,
       name, start_date, end_date, status, billing_amount, m.customer_id = owner_id AS is_owner
FROM c
"""


def active_on(day: Column) -> Column:
    """Status ACT with start_date <= day <= end_date (a null end is open)."""
    return ((F.col("status") == "ACT") & (F.col("start_date") <= day)
            & (F.col("end_date").isNull() | (F.col("end_date") >= day)))


# ---------------------------------------------------------------- counts

def membership_cube(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE) -> DataFrame:
    """Active plans by frequency and size, with margins, billing sum and share."""
    c = with_features(read_table(spark, base, "contracts")).where(active_on(F.lit(as_of)))
    cube = c.cube("frequency", "size").agg(
        F.count(F.lit(1)).alias("plans"), money_sum(F.col("billing_amount")).alias("billing"))
    whole = Window.partitionBy()
    total = F.max(F.when(F.col("frequency").isNull() & F.col("size").isNull(), F.col("plans"))).over(whole)
    return cube.select(
        F.coalesce("frequency", F.lit("ALL")).alias("frequency"),
        F.coalesce("size", F.lit("ALL")).alias("size"),
        "plans", "billing",
        (F.col("billing").cast("double") / F.col("plans")).alias("mean_billing"),
        (F.lit(100.0) * F.col("plans") / total).alias("share"))


MEMBERSHIP_CUBE_SQL = """
WITH a AS (SELECT billing_amount, """ + _FEATURES_SQL + """ FROM contracts
           WHERE status = 'ACT' AND start_date <= DATE '2025-12-31' AND (end_date IS NULL OR end_date >= DATE '2025-12-31')),
c AS (SELECT coalesce(frequency, 'ALL') AS frequency, coalesce(size, 'ALL') AS size, count(*) AS plans,
             coalesce(sum(billing_amount), 0)::DECIMAL(18,2) AS billing
      FROM a GROUP BY CUBE (frequency, size))
SELECT frequency, size, plans, billing, billing::DOUBLE / plans AS mean_billing,
       100.0 * plans / (SELECT count(*) FROM a) AS share
FROM c
"""


def _month_calendar(first: Column, last: Column, df: DataFrame) -> DataFrame:
    """Every month from ``first`` to ``last`` (one-row aggregate, exploded)."""
    bounds = df.agg(first.alias("_a"), last.alias("_b"))
    return bounds.where(F.col("_a") <= F.col("_b")).select(
        F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def membership_flows(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE) -> DataFrame:
    """Plan starts and ends per month up to ``as_of``, zero-filled, with net change."""
    c = read_table(spark, base, "contracts").where(F.col("start_date").isNotNull()) \
        .select("start_date", "end_date")
    cal = _month_calendar(F.min(month_of(F.col("start_date"))), month_of(F.lit(as_of).cast("date")), c)
    starts = c.where(F.col("start_date") <= F.lit(as_of)).groupBy(
        month_of(F.col("start_date")).alias("month")).agg(F.count(F.lit(1)).alias("starts"))
    ends = c.where(F.col("end_date") <= F.lit(as_of)).groupBy(
        month_of(F.col("end_date")).alias("month")).agg(F.count(F.lit(1)).alias("ends"))
    out = cal.join(starts, "month", "left").join(ends, "month", "left")
    s, e = F.coalesce("starts", F.lit(0)), F.coalesce("ends", F.lit(0))
    return out.select("month", s.cast("bigint").alias("starts"), e.cast("bigint").alias("ends"),
                      (s - e).cast("bigint").alias("net"))


MEMBERSHIP_FLOWS_SQL = """
WITH c AS (SELECT start_date, end_date FROM contracts WHERE start_date IS NOT NULL),
cal AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(start_date)) FROM c)::DATE,
                                      date_trunc('month', DATE '2025-12-31')::DATE, INTERVAL 1 MONTH))::DATE AS month),
s AS (SELECT date_trunc('month', start_date)::DATE AS month, count(*) AS n FROM c WHERE start_date <= DATE '2025-12-31' GROUP BY 1),
e AS (SELECT date_trunc('month', end_date)::DATE AS month, count(*) AS n FROM c WHERE end_date <= DATE '2025-12-31' GROUP BY 1)
SELECT cal.month, coalesce(s.n, 0)::BIGINT AS starts, coalesce(e.n, 0)::BIGINT AS ends,
       (coalesce(s.n, 0) - coalesce(e.n, 0))::BIGINT AS net
FROM cal LEFT JOIN s USING (month) LEFT JOIN e USING (month)
"""


def new_vs_existing(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE) -> DataFrame:
    """Per month, overlapping plans split into new (started in it) and existing.

    Each contract is expanded once into the months it overlaps (bounded by
    its length), then counted per month: no calendar-by-contract product.
    """
    c = read_table(spark, base, "contracts").where(F.col("start_date").isNotNull()) \
        .select("start_date", "end_date", "billing_amount")
    last = month_of(F.lit(as_of).cast("date"))
    first_m = month_of(F.col("start_date"))
    last_m = F.least(F.coalesce(month_of(F.col("end_date")), last), last)
    covered = c.where(first_m <= last_m).select(
        "billing_amount", first_m.alias("start_month"),
        F.explode(F.sequence(first_m, last_m, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    per = covered.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("start_month")).alias("new_plans"),
        F.count_if(F.col("month") != F.col("start_month")).alias("existing_plans"),
        money_sum(F.col("billing_amount")).alias("billing"))
    cal = _month_calendar(F.min(month_of(F.col("start_date"))), last, c)
    out = cal.join(per, "month", "left")
    return out.select("month",
                      F.coalesce("new_plans", F.lit(0)).cast("bigint").alias("new_plans"),
                      F.coalesce("existing_plans", F.lit(0)).cast("bigint").alias("existing_plans"),
                      F.coalesce("billing", F.lit(0)).cast(MONEY).alias("billing"))


NEW_VS_EXISTING_SQL = """
WITH c AS (SELECT start_date, end_date, billing_amount FROM contracts WHERE start_date IS NOT NULL),
cal AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(start_date)) FROM c)::DATE,
                                      date_trunc('month', DATE '2025-12-31')::DATE, INTERVAL 1 MONTH))::DATE AS month),
j AS (SELECT cal.month, c.* FROM cal JOIN c ON c.start_date <= (cal.month + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE
                                       AND (c.end_date IS NULL OR c.end_date >= cal.month))
SELECT cal.month,
       count(j.start_date) FILTER (WHERE date_trunc('month', j.start_date) = cal.month)::BIGINT AS new_plans,
       count(j.start_date) FILTER (WHERE date_trunc('month', j.start_date) <> cal.month)::BIGINT AS existing_plans,
       coalesce(sum(j.billing_amount), 0)::DECIMAL(18,2) AS billing
FROM cal LEFT JOIN j USING (month) GROUP BY cal.month
"""


def daily_active_members(spark: SparkSession, base: str, start: dt.date = config.YEAR_START,
                         end: dt.date = config.YEAR_END) -> DataFrame:
    """Plans and distinct people covering each day of [start, end], zero-filled."""
    c = read_table(spark, base, "contracts").where(
        F.col("status").isin("ACT", "END") & F.col("start_date").isNotNull())
    plans = c.select(F.col("membership_id").alias("key"), "start_date", "end_date")
    people = roster(c).select(F.col("customer_id").alias("key"), "start_date", "end_date") \
        .where(F.col("key").isNotNull())
    p = active_counts_by_day(plans, start, end, merge_per_key=False).withColumnRenamed("active", "plans")
    q = active_counts_by_day(people, start, end, merge_per_key=True).withColumnRenamed("active", "people")
    return p.join(q, "day").select("day", "plans", "people")


DAILY_ACTIVE_MEMBERS_SQL = """
WITH c AS (SELECT * FROM contracts WHERE status IN ('ACT', 'END') AND start_date IS NOT NULL),
cal AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day),
r AS (SELECT c.start_date, c.end_date, unnest(c.all_customers).customer_id AS cid FROM c)
SELECT day,
       (SELECT count(*) FROM c WHERE c.start_date <= day AND coalesce(c.end_date, DATE '2025-12-31') >= day)::BIGINT AS plans,
       (SELECT count(DISTINCT cid) FROM r WHERE r.start_date <= day AND coalesce(r.end_date, DATE '2025-12-31') >= day)::BIGINT AS people
FROM cal
"""


def ended_memberships(spark: SparkSession, base: str, start: dt.date = config.YEAR_START,
                      end: dt.date = config.YEAR_END, n: int = 30) -> DataFrame:
    """Plans ending in [start, end]: counts per month and name, and the n highest-billed."""
    c = read_table(spark, base, "contracts").where(
        F.col("end_date").between(F.lit(start), F.lit(end)))
    counts = c.groupBy(month_of(F.col("end_date")).alias("month"), "name").agg(
        F.count(F.lit(1)).alias("plans")).select(
        F.lit("count").alias("kind"), "month", "name", "plans",
        F.lit(None).cast("bigint").alias("membership_id"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast(MONEY).alias("billing_amount"))
    order = [F.col("billing_amount").desc_nulls_last(), F.col("membership_id")]
    top = c.orderBy(*order).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    top = top.select(F.lit("top").alias("kind"), month_of(F.col("end_date")).alias("month"), "name",
                     F.lit(1).cast("bigint").alias("plans"), "membership_id", "rank", "billing_amount")
    return counts.unionByName(top)


ENDED_MEMBERSHIPS_SQL = """
WITH c AS (SELECT * FROM contracts WHERE end_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
SELECT 'count' AS kind, date_trunc('month', end_date)::DATE AS month, name, count(*) AS plans,
       NULL::BIGINT AS membership_id, NULL::INTEGER AS rank, NULL::DECIMAL(18,2) AS billing_amount
FROM c GROUP BY ALL
UNION ALL
SELECT * FROM (
  SELECT 'top', date_trunc('month', end_date)::DATE, name, 1::BIGINT, membership_id,
         row_number() OVER (ORDER BY billing_amount DESC NULLS LAST, membership_id)::INTEGER, billing_amount
  FROM c ORDER BY billing_amount DESC NULLS LAST, membership_id LIMIT 30)
"""


def _calendar_end(as_of: dt.date, months: int) -> dt.date:
    m = as_of.month + months + 1
    y = as_of.year + (m - 1) // 12
    m = (m - 1) % 12 + 1
    nxt = dt.date(y + (m // 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def billing_projection(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE,
                       months: int = 3) -> DataFrame:
    """Projected billing of active plans per upcoming bill date, zero-filled calendar.

    The calendar is a bounded range (as_of through the last day of the
    (months + 1)th month after), so it is a small broadcast side.
    """
    last = _calendar_end(as_of, months)
    c = read_table(spark, base, "contracts").where(F.col("status") == "ACT")
    projected = F.when(F.col("unfreeze_date") > F.lit(as_of), F.lit(0).cast(MONEY)) \
        .otherwise(F.col("billing_amount"))
    bills = c.select(projected.alias("projected"), F.explode("upcoming_bill_dates").alias("bill_date")) \
        .where(F.col("bill_date").between(F.lit(as_of), F.lit(last)))
    per = bills.groupBy("bill_date").agg(money_sum(F.col("projected")).alias("amount"),
                                         F.count(F.lit(1)).alias("plans"))
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(as_of), F.lit(last))).alias("bill_date"))
    out = F.broadcast(cal).join(per, "bill_date", "left")
    return out.select("bill_date", F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount"),
                      F.coalesce("plans", F.lit(0)).cast("bigint").alias("plans"))


BILLING_PROJECTION_SQL = """
WITH c AS (SELECT CASE WHEN unfreeze_date > DATE '2025-12-31' THEN 0::DECIMAL(18,2) ELSE billing_amount END AS p,
                  unnest(upcoming_bill_dates) AS d FROM contracts WHERE status = 'ACT'),
cal AS (SELECT unnest(generate_series(DATE '2025-12-31', DATE '2026-04-30', INTERVAL 1 DAY))::DATE AS bill_date)
SELECT bill_date, coalesce(sum(c.p), 0)::DECIMAL(18,2) AS amount, count(c.d)::BIGINT AS plans
FROM cal LEFT JOIN c ON c.d = cal.bill_date GROUP BY bill_date
"""


def household_composition(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE) -> DataFrame:
    """People, adults and minors on each active family contract."""
    c = read_table(spark, base, "contracts").where(
        active_on(F.lit(as_of)) & F.lower(F.col("name")).contains("family"))
    r = roster(c)
    age = F.floor(F.datediff(F.lit(as_of), F.col("birthday")) / F.lit(365.25))
    return r.groupBy("membership_id", "name").agg(
        F.countDistinct("customer_id").alias("people"),
        F.countDistinct(F.when(age >= 18, F.col("customer_id"))).alias("adults"),
        F.countDistinct(F.when(age < 18, F.col("customer_id"))).alias("minors"))


HOUSEHOLD_COMPOSITION_SQL = """
WITH c AS (SELECT membership_id, name, unnest(all_customers) AS m FROM contracts
           WHERE status = 'ACT' AND contains(lower(name), 'family') AND start_date <= DATE '2025-12-31'
             AND (end_date IS NULL OR end_date >= DATE '2025-12-31')),
a AS (SELECT membership_id, name, m.customer_id AS cid, floor((DATE '2025-12-31' - m.birthday) / 365.25) AS age FROM c)
SELECT membership_id, name, count(DISTINCT cid) AS people, count(DISTINCT cid) FILTER (WHERE age >= 18) AS adults,
       count(DISTINCT cid) FILTER (WHERE age < 18) AS minors
FROM a GROUP BY ALL
"""


def active_plan_deadlines(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE,
                          days: int = 30) -> DataFrame:
    """Active plans ending within ``days`` days, soonest first."""
    c = read_table(spark, base, "contracts").where(
        (F.col("status") == "ACT")
        & F.col("end_date").between(F.lit(as_of), F.date_add(F.lit(as_of), days)))
    return c.select("membership_id", "owner_id", "name", "end_date",
                    F.datediff("end_date", F.lit(as_of)).alias("days_left")) \
        .orderBy("end_date", "membership_id")


ACTIVE_PLAN_DEADLINES_SQL = """
SELECT membership_id, owner_id, name, end_date, (end_date - DATE '2025-12-31')::INTEGER AS days_left
FROM contracts WHERE status = 'ACT' AND end_date BETWEEN DATE '2025-12-31' AND DATE '2025-12-31' + INTERVAL 30 DAY
ORDER BY end_date, membership_id
"""


def promo_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Promo plan holders and whether the same person later started a regular plan."""
    r = roster(read_table(spark, base, "contracts")).where(F.col("start_date").isNotNull())
    full = F.lower(F.trim(F.concat(F.col("member_first_name"), F.lit(" "), F.col("member_last_name"))))
    r = r.select(full.alias("full_name"), "start_date",
                 F.lower(F.col("name")).contains("90 for 90").alias("promo")) \
        .where(F.col("full_name").isNotNull())
    first = r.where("promo").groupBy("full_name").agg(F.min("start_date").alias("first_promo"))
    regular = r.where(~F.col("promo")).select("full_name", F.col("start_date").alias("_s"))
    later = first.join(regular, "full_name").where(F.col("_s") > F.col("first_promo")) \
        .groupBy("full_name").agg(F.min("_s").alias("first_regular_start"))
    out = first.join(later, "full_name", "left")
    return out.select("full_name", "first_promo",
                      F.col("first_regular_start").isNotNull().alias("converted"), "first_regular_start")


PROMO_CONVERSION_SQL = """
WITH r AS (SELECT lower(trim(m.first_name || ' ' || m.last_name)) AS full_name, start_date,
                  contains(lower(name), '90 for 90') AS promo
           FROM (SELECT name, start_date, unnest(all_customers) AS m FROM contracts WHERE start_date IS NOT NULL)),
f AS (SELECT full_name, min(start_date) AS first_promo FROM r WHERE promo AND full_name IS NOT NULL GROUP BY 1),
l AS (SELECT f.full_name, min(r.start_date) AS s FROM f JOIN r ON r.full_name = f.full_name AND NOT r.promo AND r.start_date > f.first_promo GROUP BY 1)
SELECT f.full_name, f.first_promo, l.s IS NOT NULL AS converted, l.s AS first_regular_start
FROM f LEFT JOIN l USING (full_name)
"""


# ---------------------------------------------------------------- flags over contracts

def trial_purchase_flag(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE) -> DataFrame:
    """Owners of a two-week trial plan, dated by their latest trial start."""
    c = read_table(spark, base, "contracts").where(
        F.col("start_date").isNotNull() & (F.col("start_date") <= F.lit(as_of))
        & contains_any(F.col("name"), ("2-week", "2 week", "two week")))
    g = c.groupBy(F.col("owner_id").alias("customer_id")).agg(F.max("start_date").alias("_d"))
    return g.select("customer_id", F.lit("trial_purchase").alias("flag_type"),
                    midnight(F.col("_d")).alias("triggered_date"), F.lit("medium").alias("priority"))


TRIAL_PURCHASE_FLAG_SQL = """
SELECT owner_id AS customer_id, 'trial_purchase' AS flag_type, max(start_date)::TIMESTAMPTZ AS triggered_date, 'medium' AS priority
FROM contracts WHERE start_date IS NOT NULL AND start_date <= DATE '2025-12-31'
  AND (contains(lower(name), '2-week') OR contains(lower(name), '2 week') OR contains(lower(name), 'two week'))
GROUP BY owner_id
"""


def winback_flag(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE,
                 days: int = 7) -> DataFrame:
    """Owners whose latest ended plan ended within ``days`` days with no newer plan started."""
    c = read_table(spark, base, "contracts").select("owner_id", "status", "start_date", "end_date")
    last = c.where((F.col("status") == "END") & (F.col("end_date") <= F.lit(as_of))) \
        .groupBy("owner_id").agg(F.max("end_date").alias("last_end")) \
        .where(F.datediff(F.lit(as_of), F.col("last_end")) <= days)
    newer = c.join(last, "owner_id").where(
        (F.col("start_date") > F.col("last_end")) & (F.col("start_date") <= F.lit(as_of))) \
        .select("owner_id").distinct()
    flagged = last.join(newer, "owner_id", "left_anti")
    return flagged.select(F.col("owner_id").alias("customer_id"), F.lit("winback").alias("flag_type"),
                          midnight(F.col("last_end")).alias("triggered_date"), F.lit("high").alias("priority"))


WINBACK_FLAG_SQL = """
WITH l AS (SELECT owner_id, max(end_date) AS last_end FROM contracts WHERE status = 'END' AND end_date <= DATE '2025-12-31' GROUP BY 1)
SELECT owner_id AS customer_id, 'winback' AS flag_type, last_end::TIMESTAMPTZ AS triggered_date, 'high' AS priority
FROM l WHERE DATE '2025-12-31' - last_end <= 7
  AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.owner_id = l.owner_id AND c.start_date > l.last_end AND c.start_date <= DATE '2025-12-31')
"""


def active_membership_flag(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Persistent flag for every owner of an active plan, with plan count and names."""
    c = read_table(spark, base, "contracts").where(F.col("status") == "ACT")
    g = c.groupBy(F.col("owner_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("plans"), F.sort_array(F.collect_set("name")).alias("plan_names"))
    return g.select("customer_id", F.lit("active_membership").alias("flag_type"),
                    F.lit(as_of).cast("timestamp").alias("triggered_date"), F.lit("low").alias("priority"),
                    "plans", "plan_names")


ACTIVE_MEMBERSHIP_FLAG_SQL = """
SELECT owner_id AS customer_id, 'active_membership' AS flag_type, TIMESTAMPTZ '2025-12-31 00:00:00+00' AS triggered_date,
       'low' AS priority, count(*) AS plans, list_sort(list_distinct(list(name))) AS plan_names
FROM contracts WHERE status = 'ACT' GROUP BY owner_id
"""


# ---------------------------------------------------------------- members and visits

def _daily_visits(visits: DataFrame) -> DataFrame:
    """Deduplicated visits pre-aggregated per (customer, day).

    Joins against per-customer anchors use this instead of raw visits, so a
    customer with a huge share of visits (a front-desk account) contributes
    at most one row per day to the join.
    """
    v = checkins(visits, "customer_id", "checkin_datetime").where(F.col("customer_id").isNotNull())
    return v.groupBy("customer_id", F.to_date("checkin_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max("checkin_datetime").alias("last_ts"),
        F.min("checkin_datetime").alias("first_ts"))


def visits_before_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Visits each owner made before their first membership, bucketed 0-4 and 5+."""
    c = read_table(spark, base, "contracts").where(F.col("start_date").isNotNull())
    owners = c.groupBy("owner_id").agg(F.min("start_date").alias("first_start"))
    daily = _daily_visits(read_table(spark, base, "visits"))
    before = owners.join(daily, owners.owner_id == daily.customer_id) \
        .where(F.col("day") < F.col("first_start")).groupBy("owner_id").agg(F.sum("n").alias("_n"))
    out = owners.join(before, "owner_id", "left")
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    return out.select("owner_id", "first_start", n.alias("prior_visits"),
                      F.when(n >= 5, "5+").otherwise(n.cast("string")).alias("bucket"))


_DEDUP_VISITS_SQL = """v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY checkin_id ORDER BY ingested_at DESC, customer_id DESC NULLS LAST, customer_first_name DESC NULLS LAST, customer_last_name DESC NULLS LAST, customer_email DESC NULLS LAST, customer_birthday DESC NULLS LAST, checkin_datetime DESC NULLS LAST, entry_method DESC NULLS LAST, entry_method_description DESC NULLS LAST, location_name DESC NULLS LAST, free_entry_reason DESC NULLS LAST) rn FROM visits) WHERE rn = 1)"""

VISITS_BEFORE_CONVERSION_SQL = "WITH " + _DEDUP_VISITS_SQL + """,
o AS (SELECT owner_id, min(start_date) AS first_start FROM contracts WHERE start_date IS NOT NULL GROUP BY 1),
p AS (SELECT o.owner_id, count(v.checkin_id) AS n FROM o LEFT JOIN v ON v.customer_id = o.owner_id AND v.checkin_datetime < o.first_start::TIMESTAMPTZ GROUP BY 1)
SELECT o.owner_id, o.first_start, p.n::BIGINT AS prior_visits, CASE WHEN p.n >= 5 THEN '5+' ELSE p.n::VARCHAR END AS bucket
FROM o JOIN p USING (owner_id)
"""


def at_risk_members(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF,
                    recent_days: int = 14, window_days: int = 60) -> DataFrame:
    """Active non-staff members who stopped (Very Inactive) or slowed (Declining Activity)."""
    ts = F.lit(as_of).cast("timestamp")
    c = read_table(spark, base, "contracts").where(
        (F.col("status") == "ACT") & ~F.lower(F.col("name")).contains("staff")
        & (F.col("start_date") <= F.date_sub(F.to_date(ts), recent_days)))
    members = roster(c).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    v = checkins(read_table(spark, base, "visits"), "customer_id", "checkin_datetime") \
        .where(F.col("checkin_datetime") <= ts)
    t = F.col("checkin_datetime")
    per = v.groupBy("customer_id").agg(
        F.max(t).alias("last_visit"),
        F.count_if(elapsed_days(ts, t) <= recent_days).alias("_recent"),
        F.count_if(elapsed_days(ts, t) <= window_days).alias("visits_60d"))
    m = members.join(per, "customer_id", "left")
    recent = F.coalesce("_recent", F.lit(0))
    win = F.coalesce("visits_60d", F.lit(0))
    risk = F.when(win == 0, "Very Inactive").when((recent == 0) & (win > 0), "Declining Activity")
    return m.select("customer_id", risk.alias("risk"), "last_visit", win.cast("bigint").alias("visits_60d")) \
        .where(F.col("risk").isNotNull())


AT_RISK_MEMBERS_SQL = "WITH " + _DEDUP_VISITS_SQL + """,
m AS (SELECT DISTINCT unnest(all_customers).customer_id AS cid FROM contracts
      WHERE status = 'ACT' AND NOT contains(lower(name), 'staff') AND start_date <= DATE '2025-12-31' - INTERVAL 14 DAY),
p AS (SELECT m.cid, max(v.checkin_datetime) AS last_visit,
             count(v.checkin_id) FILTER (WHERE v.checkin_datetime > TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 15 DAY) AS r,
             count(v.checkin_id) FILTER (WHERE v.checkin_datetime > TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 61 DAY) AS w
      FROM m LEFT JOIN v ON v.customer_id = m.cid AND v.checkin_datetime <= TIMESTAMPTZ '2025-12-31 00:00:00+00'
      WHERE m.cid IS NOT NULL GROUP BY m.cid)
SELECT cid AS customer_id, CASE WHEN w = 0 THEN 'Very Inactive' ELSE 'Declining Activity' END AS risk, last_visit, w::BIGINT AS visits_60d
FROM p WHERE w = 0 OR r = 0
"""


def new_members(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE, days: int = 28) -> DataFrame:
    """Members who started within ``days`` days, with tenure, age, lifetime visits and last visit."""
    c = read_table(spark, base, "contracts").where(
        (F.col("status") == "ACT") & ~F.lower(F.col("name")).contains("staff")
        & F.col("start_date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of)))
    r = roster(c).where(F.col("customer_id").isNotNull())
    first = r.groupBy("customer_id").agg(F.min(F.struct("start_date", "birthday")).alias("_f")) \
        .select("customer_id", F.col("_f.start_date").alias("start_date"), F.col("_f.birthday").alias("birthday"))
    daily = _daily_visits(read_table(spark, base, "visits")).where(
        F.col("day") < F.date_add(F.lit(as_of), 1))
    per = daily.join(first.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id").agg(
        F.sum("n").alias("visits"), F.max("last_ts").alias("last_visit"))
    out = first.join(per, "customer_id", "left")
    age = F.floor(F.datediff(F.lit(as_of), F.col("birthday")) / F.lit(365)).cast("int")
    return out.select("customer_id", "start_date",
                      F.datediff(F.lit(as_of), F.col("start_date")).alias("tenure_days"),
                      F.when(age.between(0, 119), age).alias("age"),
                      F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"), "last_visit")


NEW_MEMBERS_SQL = "WITH " + _DEDUP_VISITS_SQL + """,
r AS (SELECT start_date, unnest(all_customers) AS m FROM contracts
      WHERE status = 'ACT' AND NOT contains(lower(name), 'staff') AND start_date BETWEEN DATE '2025-12-31' - INTERVAL 28 DAY AND DATE '2025-12-31'),
f AS (SELECT m.customer_id AS cid, min({'s': start_date, 'b': m.birthday}) AS x FROM r WHERE m.customer_id IS NOT NULL GROUP BY 1),
p AS (SELECT f.cid, count(v.checkin_id) AS n, max(v.checkin_datetime) AS lv FROM f LEFT JOIN v ON v.customer_id = f.cid
        AND v.checkin_datetime < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY 1)
SELECT f.cid AS customer_id, x.s AS start_date, (DATE '2025-12-31' - x.s)::INTEGER AS tenure_days,
       CASE WHEN floor((DATE '2025-12-31' - x.b) / 365) BETWEEN 0 AND 119 THEN floor((DATE '2025-12-31' - x.b) / 365)::INTEGER END AS age,
       p.n::BIGINT AS visits, p.lv AS last_visit
FROM f JOIN p USING (cid)
"""


def dormant_members(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE,
                    windows=(14, 30)) -> DataFrame:
    """Active members with no visit in the last 14 and 30 days, and engagement."""
    c = read_table(spark, base, "contracts").where(active_on(F.lit(as_of)))
    members = roster(c).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    ts = F.to_timestamp(F.lit(as_of))
    v = checkins(read_table(spark, base, "visits"), "customer_id", "checkin_datetime")
    longest = max(windows)
    recent = v.where(F.col("checkin_datetime").between(ts - F.expr(f"INTERVAL {longest} DAYS"), ts))
    last = recent.groupBy("customer_id").agg(F.max("checkin_datetime").alias("_last"))
    m = members.join(last, "customer_id", "left")
    aggs = [F.count(F.lit(1)).alias("active")]
    for n in windows:
        seen = F.col("_last") >= ts - F.expr(f"INTERVAL {n} DAYS")
        aggs.append(F.count_if(~F.coalesce(seen, F.lit(False))).alias(f"d{n}"))
    one = m.agg(*aggs)
    rows = [F.struct(F.lit(n).alias("window_days"), F.col(f"d{n}").alias("dormant")) for n in windows]
    out = one.select("active", F.explode(F.array(*rows)).alias("w"))
    return out.select(F.col("w.window_days").alias("window_days"), "active",
                      F.col("w.dormant").alias("dormant"),
                      F.when(F.col("active") > 0, 1.0 - F.col("w.dormant") / F.col("active")).alias("engagement"))


DORMANT_MEMBERS_SQL = "WITH " + _DEDUP_VISITS_SQL + """,
m AS (SELECT DISTINCT unnest(all_customers).customer_id AS cid FROM contracts
      WHERE status = 'ACT' AND start_date <= DATE '2025-12-31' AND (end_date IS NULL OR end_date >= DATE '2025-12-31')),
m2 AS (SELECT * FROM m WHERE cid IS NOT NULL),
w AS (SELECT * FROM (VALUES (14), (30)) t(n)),
d AS (SELECT w.n, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.customer_id = m2.cid
          AND v.checkin_datetime BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' - to_days(w.n) AND TIMESTAMPTZ '2025-12-31 00:00:00+00')) AS dormant,
             count(*) AS active
      FROM w, m2 GROUP BY w.n)
SELECT w.n::INTEGER AS window_days, coalesce(d.active, 0)::BIGINT AS active, coalesce(d.dormant, 0)::BIGINT AS dormant,
       CASE WHEN coalesce(d.active, 0) > 0 THEN 1.0 - d.dormant / d.active END AS engagement
FROM w LEFT JOIN d USING (n)
"""


# ---------------------------------------------------------------- team dues

# Team level of a dues plan: the first keyword its name contains.
TEAM_LEVELS = (("development", "Development"), ("comp", "Comp"), ("rec", "Rec"))
# Recreational-team dues for families that also hold a climbing plan.
REC_MEMBER_RATE = "149.00"


def team_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Active team-dues members matched to an active climbing plan, with pricing flags.

    A team member matches a person on another active, non-team plan with
    the same first and last name, else the same last name and a first name
    containing theirs.  The join is on the normalized last name and the
    first two letters of the first name, which stand somewhere in a name
    that contains it; containment is a filter on its pairs.  Rec dues above
    the member rate with a plan, or exactly at it without one, are flagged.
    """
    c = read_table(spark, base, "contracts").where(F.col("status") == "ACT")
    people = with_features(roster(c)).select(
        "membership_id", "customer_id", "name", "size", "is_team_dues", "billing_amount",
        F.lower(F.trim("member_first_name")).alias("first"),
        F.lower(F.trim("member_last_name")).alias("last"),
        "member_first_name", "member_last_name")
    team = people.where(F.col("is_team_dues")).select(
        F.col("membership_id").alias("team_membership_id"), F.col("customer_id"),
        F.col("member_first_name").alias("first_name"), F.col("member_last_name").alias("last_name"),
        F.col("name").alias("team_plan"), F.col("billing_amount").alias("team_cost"), "first", "last")
    team = team.withColumn("team_type", first_match_label(F.col("team_plan")))
    climbing = people.where(~F.col("is_team_dues")).select(
        F.col("membership_id").alias("plan_id"), F.col("name").alias("plan_name"),
        F.col("size").alias("plan_size"), F.col("first").alias("p_first"), F.col("last").alias("last"))
    at = F.sequence(F.lit(1), F.greatest(F.length("p_first"), F.lit(1)))
    pairs_of_letters = F.transform(at, lambda i: F.substring(F.col("p_first"), i, F.lit(2)))
    letters = F.transform(at, lambda i: F.substring(F.col("p_first"), i, F.lit(1)))
    held = climbing.where(F.col("p_first").isNotNull()) \
        .withColumn("start", F.explode(F.array_distinct(F.concat(pairs_of_letters, letters, F.array(F.lit(""))))))
    pairs = team.withColumn("start", F.substring("first", 1, 2)).join(held, ["last", "start"]) \
        .where(F.col("p_first").contains(F.col("first")))
    best = pairs.groupBy("team_membership_id", "customer_id", "first", "last").agg(
        F.min(F.struct((F.col("p_first") != F.col("first")).alias("_fuzzy"), "plan_id", "plan_name",
                       "plan_size")).alias("_b"))
    r = team.join(best, ["team_membership_id", "customer_id", "first", "last"], "left")
    has_plan = F.col("_b").isNotNull()
    rate = F.lit(REC_MEMBER_RATE).cast(MONEY)
    issue = (F.when((F.col("team_type") == "Rec") & has_plan & (F.col("team_cost") > rate), F.lit("member rate expected"))
             .when((F.col("team_type") == "Rec") & ~has_plan & (F.col("team_cost") == rate), F.lit("member rate without a plan")))
    return r.select(
        "team_membership_id", "customer_id", "first_name", "last_name", "team_type", "team_cost",
        has_plan.alias("has_climbing_membership"),
        F.col("_b.plan_id").alias("climbing_membership_id"), F.col("_b.plan_name").alias("climbing_membership_type"),
        F.col("_b.plan_size").alias("climbing_membership_size"),
        F.col("_b._fuzzy").alias("matched_by_contains"), issue.alias("pricing_issue"))


def first_match_label(plan: Column) -> Column:
    low = F.lower(plan)
    expr = None
    for keyword, label in TEAM_LEVELS:
        cond = F.coalesce(low.contains(keyword), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit("Other"))
