"""Failed membership charges and failure rates of active plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.functions.dates import month_of
from belay.functions.money import money_sum
from belay.plans.common import membership_failures
from belay.plans.memberships import plan_size
from belay.sources.tables import read_table


def failed_payments_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Failed membership charges with membership id, decline code and their plan."""
    f = membership_failures(read_table(spark, base, "payment_intents"))
    plans = read_table(spark, base, "contracts").select(
        "membership_id", F.col("name").alias("plan_name"), F.col("status").alias("plan_status"))
    return f.join(plans, "membership_id", "left").select(
        "payment_intent_id", "membership_id", "description", "amount", "created", "status",
        "decline_code", "plan_name", "plan_status")


_FAILURES_SQL = """
f AS (SELECT DISTINCT ON (id) id, description, amount, created, status, last_payment_error.decline_code AS decline_code,
             TRY_CAST(nullif(regexp_extract(lower(description), 'membership #(\\d+)', 1), '') AS BIGINT) AS membership_id
      FROM payment_intents
      WHERE status IN ('requires_payment_method', 'payment_failed', 'canceled')
        AND (contains(lower(description), 'membership') OR contains(lower(description), 'renewal')
             OR contains(lower(description), 'initial payment')))
"""

FAILED_PAYMENTS_INGEST_SQL = "WITH " + _FAILURES_SQL + """
SELECT f.id AS payment_intent_id, f.membership_id, f.description, (f.amount::DECIMAL(18,2) / 100)::DECIMAL(18,2) AS amount,
       to_timestamp(f.created) AS created, f.status, f.decline_code, c.name AS plan_name, c.status AS plan_status
FROM f LEFT JOIN contracts c ON c.membership_id = f.membership_id
"""


def payment_failure_trend(spark: SparkSession, base: str) -> DataFrame:
    """Failed membership charges per month and decline code, with amounts."""
    f = membership_failures(read_table(spark, base, "payment_intents"))
    return f.groupBy(month_of(F.to_date("created")).alias("month"),
                     F.coalesce("decline_code", F.lit("unknown")).alias("decline_code")).agg(
        F.count(F.lit(1)).alias("failures"), money_sum(F.col("amount")).alias("amount"))


PAYMENT_FAILURE_TREND_SQL = "WITH " + _FAILURES_SQL + """
SELECT date_trunc('month', to_timestamp(created)::DATE)::DATE AS month, coalesce(decline_code, 'unknown') AS decline_code,
       count(*) AS failures, sum(amount::DECIMAL(18,2) / 100)::DECIMAL(18,2) AS amount
FROM f GROUP BY ALL
"""


def payment_failure_rates(spark: SparkSession, base: str) -> DataFrame:
    """Failure rates of active plans by plan size."""
    plans = read_table(spark, base, "contracts").where(F.col("status") == "ACT") \
        .select("membership_id", plan_size(F.col("name")).alias("size"))
    f = membership_failures(read_table(spark, base, "payment_intents")).where(
        F.col("membership_id").isNotNull()).select("membership_id", "decline_code")
    hit = plans.join(f, "membership_id")
    insufficient = F.col("decline_code") == "insufficient_funds"
    per = hit.groupBy("size").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("membership_id").alias("failing_plans"),
        F.count_if(insufficient).alias("insufficient"),
        F.countDistinct(F.when(insufficient, F.col("membership_id"))).alias("_ins_plans"))
    sizes = plans.groupBy("size").agg(F.count(F.lit(1)).alias("plans"))
    out = sizes.join(per, "size", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select(
        "size", "plans", z("failures").alias("failures"), z("failing_plans").alias("failing_plans"),
        z("insufficient").alias("insufficient"),
        F.bround(F.lit(100.0) * z("failing_plans") / F.col("plans"), 1).alias("failure_rate"),
        F.bround(F.lit(100.0) * z("_ins_plans") / F.col("plans"), 1).alias("insufficient_rate"))


PAYMENT_FAILURE_RATES_SQL = "WITH " + _FAILURES_SQL + """,
p AS (SELECT membership_id, CASE WHEN contains(lower(name), 'family') THEN 'family' WHEN contains(lower(name), 'duo') THEN 'duo'
       WHEN contains(lower(name), 'corporate') OR contains(lower(name), 'founders business') THEN 'corporate' ELSE 'solo' END AS size
      FROM contracts WHERE status = 'ACT'),
h AS (SELECT p.size, f.membership_id, f.decline_code FROM p JOIN f ON f.membership_id = p.membership_id),
s AS (SELECT size, count(*) AS plans FROM p GROUP BY 1),
a AS (SELECT size, count(*) AS failures, count(DISTINCT membership_id) AS failing_plans,
             count(*) FILTER (WHERE decline_code = 'insufficient_funds') AS insufficient,
             count(DISTINCT membership_id) FILTER (WHERE decline_code = 'insufficient_funds') AS ip FROM h GROUP BY 1)
SELECT s.size, s.plans, coalesce(a.failures, 0)::BIGINT AS failures, coalesce(a.failing_plans, 0)::BIGINT AS failing_plans,
       coalesce(a.insufficient, 0)::BIGINT AS insufficient,
       round_even(100.0 * coalesce(a.failing_plans, 0) / s.plans, 1)::DOUBLE AS failure_rate,
       round_even(100.0 * coalesce(a.ip, 0) / s.plans, 1)::DOUBLE AS insufficient_rate
FROM s LEFT JOIN a USING (size)
"""
