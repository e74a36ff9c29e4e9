"""Point-of-sale basket reports: basket sizes, mixed baskets, gear attach
and day-pass group sizes.

Everything per order is row-local array work on the order's ``line_items``
(``exists``, ``filter``, ``aggregate``), so the only shuffles are the
dedupe of orders by id and the final small aggregate, both combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from belay.functions.dates import iso_timestamp, month_of
from belay.functions.money import cents_to_money
from belay.plans.common import completed_orders
from belay.sources.tables import read_table

DAY_PASS = "day pass"


def _whole() -> Window:
    """A window over the whole result; the reports here end in one row per
    band or line count, so it is tiny."""
    return Window.partitionBy()


def _is_day_pass(line: F.Column) -> F.Column:
    return F.lower(line["name"]).contains(DAY_PASS)


def basket_sizes(spark: SparkSession, base: str) -> DataFrame:
    """How many completed orders have 1, 2, 3... lines, with share and amount."""
    o = completed_orders(read_table(spark, base, "pos_orders")).where(F.size("line_items") > 0)
    per_order = o.select(
        F.size("line_items").cast("int").alias("lines"),
        F.aggregate("line_items", F.lit(None).cast("bigint"),
                    lambda acc, x: F.when(x["total_money"]["amount"].isNull(), acc)
                    .otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + x["total_money"]["amount"])
                    ).alias("cents"))
    g = per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"), F.sum("cents").alias("cents"))
    total = F.sum("orders").over(_whole())
    return g.select("lines", "orders", (F.lit(100.0) * F.col("orders") / total).alias("share"),
                    cents_to_money(F.col("cents")).alias("amount"))


BASKET_SIZES_SQL = """
WITH o AS (SELECT DISTINCT ON (id) * FROM pos_orders WHERE state = 'COMPLETED' AND len(line_items) > 0),
p AS (SELECT len(line_items)::INT AS lines,
             (SELECT sum(x.total_money.amount) FROM unnest(o.line_items) AS t(x)) AS cents FROM o),
g AS (SELECT lines, count(*) AS orders, sum(cents) AS cents FROM p GROUP BY lines)
SELECT lines, orders, 100.0 * orders / sum(orders) OVER () AS share,
       (cents::DECIMAL(18,2) / 100)::DECIMAL(18,2) AS amount
FROM g
"""


def mixed_baskets(spark: SparkSession, base: str) -> DataFrame:
    """Completed orders holding both a youth and an adult day pass."""
    o = completed_orders(read_table(spark, base, "pos_orders"))
    passes = F.filter("line_items", _is_day_pass)

    def count_of(word: str) -> F.Column:
        return F.size(F.filter(passes, lambda x: F.coalesce(
            F.lower(x["variation_name"]).contains(word), F.lit(False)))).cast("bigint")

    r = o.select(F.col("id").alias("order_id"), count_of("youth").alias("youth_lines"),
                 count_of("adult").alias("adult_lines"))
    return r.where((F.col("youth_lines") > 0) & (F.col("adult_lines") > 0))


MIXED_BASKETS_SQL = """
WITH o AS (SELECT DISTINCT ON (id) * FROM pos_orders WHERE state = 'COMPLETED'),
l AS (SELECT o.id AS order_id, unnest(o.line_items) AS x FROM o),
c AS (SELECT order_id,
             count(*) FILTER (WHERE lower(x.name) LIKE '%day pass%' AND lower(x.variation_name) LIKE '%youth%') AS youth_lines,
             count(*) FILTER (WHERE lower(x.name) LIKE '%day pass%' AND lower(x.variation_name) LIKE '%adult%') AS adult_lines
      FROM l GROUP BY order_id)
SELECT order_id, youth_lines, adult_lines FROM c WHERE youth_lines > 0 AND adult_lines > 0
"""


def gear_attach_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per month, day-pass orders and the share of them that also buy gear."""
    o = completed_orders(read_table(spark, base, "pos_orders"))
    has_pass = F.exists("line_items", lambda x: F.coalesce(_is_day_pass(x), F.lit(False)))
    has_gear = F.exists("line_items", lambda x: F.coalesce(F.lower(x["name"]).contains("gear"), F.lit(False)))
    p = o.where(has_pass).select(month_of(F.to_date(iso_timestamp(F.col("created_at")))).alias("month"),
                                 has_gear.alias("gear"))
    g = p.groupBy("month").agg(F.count(F.lit(1)).alias("pass_orders"), F.count_if("gear").alias("with_gear"))
    return g.select("month", "pass_orders", "with_gear",
                    (F.lit(100.0) * F.col("with_gear") / F.col("pass_orders")).alias("attach_rate"))


GEAR_ATTACH_RATE_SQL = """
WITH o AS (SELECT DISTINCT ON (id) * FROM pos_orders WHERE state = 'COMPLETED'),
p AS (SELECT date_trunc('month', (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE)::DATE AS month,
             len(list_filter(line_items, lambda x: lower(x.name) LIKE '%gear%')) > 0 AS gear
      FROM o WHERE len(list_filter(line_items, lambda x: lower(x.name) LIKE '%day pass%')) > 0)
SELECT month, count(*) AS pass_orders, count(*) FILTER (WHERE gear) AS with_gear,
       100.0 * count(*) FILTER (WHERE gear) / count(*) AS attach_rate
FROM p GROUP BY month
"""

# Day-pass quantity bands: upper bounds (inclusive) and their labels.
QUANTITY_BANDS = ((1, "1"), (2, "2"), (4, "3-4"))
TOP_BAND = "5+"


def group_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Day-pass purchase lines by quantity band, with shares of lines and passes."""
    o = completed_orders(read_table(spark, base, "pos_orders"))
    lines = o.select(F.explode(F.filter("line_items", _is_day_pass)).alias("line"))
    q = F.coalesce(F.col("line.quantity").try_cast("double").cast("bigint"), F.lit(1).cast("bigint"))
    band = F.lit(TOP_BAND)
    for upper, label in reversed(QUANTITY_BANDS):
        band = F.when(F.col("q") <= upper, F.lit(label)).otherwise(band)
    x = lines.select(q.alias("q")).select(band.alias("band"), "q")
    g = x.groupBy("band").agg(F.count(F.lit(1)).alias("purchases"), F.sum("q").alias("passes"))
    w = _whole()
    return g.select("band", "purchases", "passes",
                    (F.lit(100.0) * F.col("purchases") / F.sum("purchases").over(w)).alias("purchase_share"),
                    (F.lit(100.0) * F.col("passes") / F.sum("passes").over(w)).alias("pass_share"))


GROUP_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT ON (id) * FROM pos_orders WHERE state = 'COMPLETED'),
l AS (SELECT unnest(o.line_items) AS x FROM o),
q AS (SELECT coalesce(trunc(TRY_CAST(x.quantity AS DOUBLE))::BIGINT, 1) AS q
      FROM l WHERE lower(x.name) LIKE '%day pass%'),
b AS (SELECT CASE WHEN q <= 1 THEN '1' WHEN q <= 2 THEN '2' WHEN q <= 4 THEN '3-4' ELSE '5+' END AS band, q FROM q),
g AS (SELECT band, count(*) AS purchases, sum(q) AS passes FROM b GROUP BY band)
SELECT band, purchases, passes, 100.0 * purchases / sum(purchases) OVER () AS purchase_share,
       100.0 * passes / sum(passes) OVER () AS pass_share
FROM g
"""
