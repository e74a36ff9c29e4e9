"""Point-of-sale order lines at their own totals, and what gear adds to a day pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.functions.dates import iso_timestamp
from belay.functions.money import MONEY, cents_to_money
from belay.operators.dedupe import one_per_key
from belay.plans.common import completed_orders
from belay.sources.sinks import store
from belay.sources.tables import read_table

YOUTH_WORDS = ("youth", "under 14", "kid", "child")
ADULT_WORDS = ("adult", "14 and up")


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per order line; ``date`` is null where the order's time is unreadable."""
    lines = one_per_key(orders, ["id"]).select("id", "state", "created_at", F.posexplode("line_items").alias("n", "line"))

    def money(name: str) -> Column:
        return F.coalesce(cents_to_money(F.col(f"line.{name}.amount")), F.lit(0)).cast(MONEY)

    return lines.select(
        F.concat("id", F.lit("_item_number_"), (F.col("n") + 1).cast("string")).alias("transaction_id"),
        F.to_date(iso_timestamp(F.col("created_at"))).alias("date"),
        F.coalesce("line.name", F.lit("No Name")).alias("name"),
        F.coalesce("line.variation_name", F.lit("No Description")).alias("description"),
        money("total_money").alias("total_amount"),
        (money("total_money") - money("total_tax_money")).cast(MONEY).alias("pre_tax_amount"),
        money("total_tax_money").alias("tax_amount"), money("total_discount_money").alias("discount_amount"),
        F.col("state").alias("status"))


def order_lines_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Order lines as ledger rows, stored; lines of orders without a readable time are stored apart."""
    rows = order_lines(read_table(spark, base, "pos_orders"))
    store(rows.where("date is null"), "order_lines_rejected", out)
    return store(rows.where("date is not null"), "order_lines", out)


ORDER_LINES_INGEST_SQL = """
WITH o AS (SELECT DISTINCT ON (id) * FROM pos_orders),
l AS (SELECT id, state, created_at, generate_subscripts(line_items, 1) AS n, unnest(line_items) AS x FROM o),
m AS (SELECT *, (coalesce(x.total_money.amount, 0)::DECIMAL(18,2) / 100)::DECIMAL(18,2) AS total,
             (coalesce(x.total_tax_money.amount, 0)::DECIMAL(18,2) / 100)::DECIMAL(18,2) AS tax FROM l)
SELECT id || '_item_number_' || n AS transaction_id, TRY_CAST(created_at AS TIMESTAMPTZ)::DATE AS date,
       coalesce(x.name, 'No Name') AS name, coalesce(x.variation_name, 'No Description') AS description,
       total AS total_amount, (total - tax)::DECIMAL(18,2) AS pre_tax_amount, tax AS tax_amount,
       (coalesce(x.total_discount_money.amount, 0)::DECIMAL(18,2) / 100)::DECIMAL(18,2) AS discount_amount, state AS status
FROM m WHERE TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL
"""


def gear_upgrade_premium(spark: SparkSession, base: str) -> DataFrame:
    """Per age group, how often day-pass orders add gear and how much more those orders cost."""
    orders = completed_orders(read_table(spark, base, "pos_orders"))

    def named(line: Column, word: str) -> Column:
        return F.coalesce(F.lower(line["name"]).contains(word), F.lit(False))

    passes = F.filter("line_items", lambda x: named(x, "day pass"))
    label = F.lower(F.array_join(F.transform(passes, lambda x: F.concat_ws(" ", x["name"], x["variation_name"])), "\n"))

    def has(words: tuple[str, ...]) -> Column:
        return F.greatest(*[label.contains(w) for w in words])

    youth, adult = has(YOUTH_WORDS), has(ADULT_WORDS)
    group = F.when(youth & adult, "mixed").when(youth, "youth").when(adult, "adult").otherwise("unknown")
    priced = F.filter("line_items", lambda x: named(x, "day pass") | named(x, "gear"))
    cents = F.aggregate(priced, F.lit(0).cast("bigint"),
                        lambda total, x: total + F.coalesce(x["total_money"]["amount"], F.lit(0)))
    rows = orders.where(F.size(passes) > 0).select(
        group.alias("age_group"), F.exists("line_items", lambda x: named(x, "gear")).alias("gear"),
        (cents / 100).alias("price"))
    with_gear, without = F.when(F.col("gear"), F.col("price")), F.when(~F.col("gear"), F.col("price"))
    return rows.groupBy("age_group").agg(
        F.count("*").alias("pass_orders"), F.count_if("gear").alias("with_gear"),
        (F.lit(100.0) * F.count_if("gear") / F.count("*")).alias("attach_rate"),
        F.avg(with_gear).alias("mean_with"), F.avg(without).alias("mean_without"),
        F.median(with_gear).alias("median_with"), F.median(without).alias("median_without"),
        (F.avg(with_gear) - F.avg(without)).alias("premium"))


GEAR_UPGRADE_PREMIUM_SQL = """
WITH o AS (SELECT DISTINCT ON (id) * FROM pos_orders WHERE state = 'COMPLETED'),
l AS (SELECT id, lower(coalesce(x.name, '')) AS name, lower(concat_ws(' ', x.name, x.variation_name)) AS label,
             coalesce(x.total_money.amount, 0) AS cents FROM (SELECT id, unnest(line_items) AS x FROM o)),
p AS (SELECT id, bool_or(contains(name, 'gear')) AS gear,
             sum(cents) FILTER (WHERE contains(name, 'day pass') OR contains(name, 'gear')) / 100.0 AS price,
             coalesce(bool_or(regexp_matches(label, 'youth|under 14|kid|child')) FILTER (WHERE contains(name, 'day pass')), false) AS y,
             coalesce(bool_or(regexp_matches(label, 'adult|14 and up')) FILTER (WHERE contains(name, 'day pass')), false) AS a
      FROM l GROUP BY id HAVING bool_or(contains(name, 'day pass')))
SELECT CASE WHEN y AND a THEN 'mixed' WHEN y THEN 'youth' WHEN a THEN 'adult' ELSE 'unknown' END AS age_group,
       count(*) AS pass_orders, count(*) FILTER (WHERE gear) AS with_gear, 100.0 * count(*) FILTER (WHERE gear) / count(*) AS attach_rate,
       avg(price) FILTER (WHERE gear) AS mean_with, avg(price) FILTER (WHERE NOT gear) AS mean_without,
       median(price) FILTER (WHERE gear) AS median_with, median(price) FILTER (WHERE NOT gear) AS median_without,
       avg(price) FILTER (WHERE gear) - avg(price) FILTER (WHERE NOT gear) AS premium
FROM p GROUP BY 1
"""
