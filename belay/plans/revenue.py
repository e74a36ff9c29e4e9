"""Card and point-of-sale revenue: ledger rows, categories and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from belay import config
from belay.functions.dates import iso_timestamp, month_of
from belay.functions.money import MONEY, cents_to_money, money_sum, pre_tax
from belay.functions.text import first_match
from belay.operators.asof import nearest_earlier_match
from belay.plans.common import (card_sales, completed_orders, latest_pos_payments,
                                pos_revenue, succeeded_refunds)
from belay.sources.sinks import store
from belay.sources.tables import read_table

# Revenue categories: the first keyword the lower-cased description contains
# wins, in this order; anything else is Retail.
CATEGORY_RULES = (
    ("day pass", "Day Pass"),
    ("team dues", "Team"),
    ("entry pass", "Day Pass"),
    ("initial payment", "New Membership"),
    ("renewal payment", "Membership Renewal"),
    ("membership renewal", "Membership Renewal"),
    ("new membership", "New Membership"),
    ("fitness", "Programming"),
    ("transformation", "Programming"),
    ("climbing technique", "Programming"),
    ("competition quality", "Retail"),
    ("comp", "Programming"),
    ("class", "Programming"),
    ("camp", "Programming"),
    ("event", "Event Booking"),
    ("birthday", "Event Booking"),
    ("retreat", "Event Booking"),
    ("pass", "Day Pass"),
    ("booking", "Event Booking"),
    ("gear upgrade", "Day Pass"),
)
DEFAULT_CATEGORY = "Retail"


def categorize(df: DataFrame, text: str = "description",
               rules=CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> DataFrame:
    return df.withColumn("revenue_category", first_match(F.col(text), rules, default))


# ---------------------------------------------------------------- ingest

def card_ledger_rows(intents: DataFrame) -> DataFrame:
    s = card_sales(intents)
    total = F.col("amount")
    return s.select(
        "transaction_id", "date", "description", "name",
        total.alias("total_amount"),
        pre_tax(total).alias("pre_tax_amount"),
        (total - pre_tax(total)).cast(MONEY).alias("tax_amount"),
        "receipt_email", "billing_email",
        F.lit("card").alias("data_source"),
    )


def card_payments_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Card payment intents to ledger rows, stored as the card ledger table."""
    rows = card_ledger_rows(read_table(spark, base, "payment_intents"))
    return store(rows, "card_ledger", out)


CARD_PAYMENTS_INGEST_SQL = """
SELECT id AS transaction_id, to_timestamp(created)::DATE AS date, description,
       latest_charge.billing_name AS name,
       (amount_received::DECIMAL(18,2) / 100)::DECIMAL(18,2) AS total_amount,
       round_even((amount_received::DECIMAL(18,2) / 100) / 1.0825, 2)::DECIMAL(18,2) AS pre_tax_amount,
       ((amount_received::DECIMAL(18,2) / 100) - round_even((amount_received::DECIMAL(18,2) / 100) / 1.0825, 2))::DECIMAL(18,2) AS tax_amount,
       latest_charge.receipt_email AS receipt_email, latest_charge.billing_email AS billing_email,
       'card' AS data_source
FROM (SELECT DISTINCT ON (id) * FROM payment_intents WHERE status = 'succeeded' AND livemode)
"""


def refund_ledger_rows(refunds: DataFrame) -> DataFrame:
    r = succeeded_refunds(refunds)
    total = (-F.col("amount")).cast(MONEY)
    return r.select(
        F.concat(F.lit("refund_"), F.col("refund_id")).alias("transaction_id"),
        "date", "charge_id",
        total.alias("total_amount"),
        pre_tax(total).alias("pre_tax_amount"),
        (total - pre_tax(total)).cast(MONEY).alias("tax_amount"),
        F.lit("Refund").alias("revenue_category"),
        F.lit("card").alias("data_source"),
    )


def card_refunds_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Succeeded card refunds as negative ledger rows."""
    return refund_ledger_rows(read_table(spark, base, "card_refunds"))


CARD_REFUNDS_INGEST_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM card_refunds WHERE status = 'succeeded'),
t AS (SELECT id, charge, created, (-(amount::DECIMAL(18,2)) / 100)::DECIMAL(18,2) AS total FROM r)
SELECT 'refund_' || id AS transaction_id, to_timestamp(created)::DATE AS date, charge AS charge_id,
       total AS total_amount, round_even(total / 1.0825, 2)::DECIMAL(18,2) AS pre_tax_amount,
       (total - round_even(total / 1.0825, 2))::DECIMAL(18,2) AS tax_amount,
       'Refund' AS revenue_category, 'card' AS data_source
FROM t
"""


def pos_sale_rows(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed payments split over their completed order's lines in cents.

    Each line gets floor(amount * line total / order total), equal floors when
    the totals sum to 0, and the last line the remainder, so the shares of a
    payment always sum to its amount.  All of it is row-local array work on
    the joined order, no window or second shuffle.
    """
    pay = latest_pos_payments(payments).where(F.col("status") == "COMPLETED").select(
        F.col("id").alias("payment_id"), "order_id",
        F.col("created_at").alias("paid_at"),
        F.col("amount_money.amount").alias("cents"))
    ords = completed_orders(orders).where(F.size("line_items") > 0).select(
        F.col("id").alias("order_id"), "line_items")
    j = pay.join(ords, "order_id")
    total_expr = "aggregate(line_items, 0L, (acc, x) -> acc + coalesce(x.total_money.amount, 0L))"
    j = j.withColumn("_n", F.size("line_items")).withColumn("_t", F.expr(total_expr))
    share = ("CASE WHEN _t = 0 THEN floor(cents / _n) "
             "ELSE floor(cents * coalesce({x}.total_money.amount, 0L) / _t) END")
    floors_before_last = F.expr(
        "aggregate(slice(line_items, 1, _n - 1), 0L, (acc, y) -> acc + "
        + share.format(x="y") + ")")
    j = j.withColumn("_head", F.when(F.col("_n") > 1, floors_before_last).otherwise(F.lit(0)))
    x = j.select("*", F.posexplode("line_items").alias("n", "line"))
    cents = F.when(F.col("n") == F.col("_n") - 1, F.col("cents") - F.col("_head")) \
        .otherwise(F.expr(share.format(x="line")))
    variation = F.col("line.variation_name")
    qty = F.col("line.quantity").try_cast("double")
    return x.select(
        F.concat(F.col("payment_id"), F.lit("_item_"), F.col("n").cast("string")).alias("transaction_id"),
        "payment_id",
        F.to_date(iso_timestamp(F.col("paid_at"))).alias("date"),
        F.when(variation.isNull() | (variation == ""), F.lit("No Description"))
         .otherwise(variation).alias("description"),
        cents_to_money(cents.cast("bigint")).alias("total_amount"),
        qty.try_cast("int").alias("quantity"),
        F.lit("pos").alias("data_source"),
        F.col("line.name").alias("item_name"),
        F.col("n").alias("line_number"),
        cents_to_money(F.col("line.total_money.amount")).alias("line_total"),
        cents_to_money(F.col("line.total_tax_money.amount")).alias("line_tax"),
    )


def pos_sales_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Strict point-of-sale ingest, stored as the point-of-sale ledger table."""
    rows = pos_sale_rows(read_table(spark, base, "pos_payments"),
                         read_table(spark, base, "pos_orders"))
    rows = rows.select("transaction_id", "payment_id", "date", "description",
                       "total_amount", "quantity", "data_source")
    return store(rows, "pos_ledger", out)


POS_SALES_INGEST_SQL = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at::TIMESTAMPTZ DESC, amount_money.amount DESC) rn
                 FROM pos_payments) WHERE rn = 1 AND status = 'COMPLETED'),
o AS (SELECT * FROM pos_orders WHERE state = 'COMPLETED' AND len(line_items) > 0),
l0 AS (
  SELECT p.id AS pid, p.created_at, p.amount_money.amount AS cents, o.line_items AS li,
         generate_subscripts(o.line_items, 1) AS i
  FROM p JOIN o ON p.order_id = o.id),
l AS (
  SELECT pid, created_at, cents, i - 1 AS n, li[i] AS line, len(li) AS cnt,
         list_sum(list_transform(li, lambda x: coalesce(x.total_money.amount, 0))) AS tot FROM l0),
s AS (
  SELECT *, CASE WHEN tot = 0 THEN floor(cents / cnt) ELSE floor(cents * coalesce(line.total_money.amount, 0) / tot) END AS fl FROM l),
f AS (
  SELECT *, CASE WHEN n = cnt - 1 THEN cents - coalesce(sum(fl) OVER (PARTITION BY pid) - fl, 0) ELSE fl END AS share FROM s)
SELECT pid || '_item_' || n::VARCHAR AS transaction_id, pid AS payment_id,
       created_at::TIMESTAMPTZ::DATE AS date,
       CASE WHEN line.variation_name IS NULL OR line.variation_name = '' THEN 'No Description' ELSE line.variation_name END AS description,
       (share::DECIMAL(18,2) / 100)::DECIMAL(18,2) AS total_amount,
       trunc(TRY_CAST(line.quantity AS DOUBLE))::INTEGER AS quantity,
       'pos' AS data_source
FROM f
"""


# ---------------------------------------------------------------- categories

def revenue_categories(spark: SparkSession, base: str) -> DataFrame:
    """Each card sale with the category of the first keyword its description contains."""
    s = card_sales(read_table(spark, base, "payment_intents"))
    return categorize(s).select("transaction_id", "description", "revenue_category")


REVENUE_CATEGORIES_SQL = """
WITH s AS (SELECT DISTINCT ON (id) id, description FROM payment_intents WHERE status='succeeded' AND livemode),
d AS (SELECT id, description, lower(coalesce(description, '')) AS t FROM s)
SELECT id AS transaction_id, description,
  CASE WHEN contains(t, 'day pass') THEN 'Day Pass'
       WHEN contains(t, 'team dues') THEN 'Team'
       WHEN contains(t, 'entry pass') THEN 'Day Pass'
       WHEN contains(t, 'initial payment') THEN 'New Membership'
       WHEN contains(t, 'renewal payment') OR contains(t, 'membership renewal') THEN 'Membership Renewal'
       WHEN contains(t, 'new membership') THEN 'New Membership'
       WHEN contains(t, 'fitness') OR contains(t, 'transformation') OR contains(t, 'climbing technique') THEN 'Programming'
       WHEN contains(t, 'competition quality') THEN 'Retail'
       WHEN contains(t, 'comp') OR contains(t, 'class') OR contains(t, 'camp') THEN 'Programming'
       WHEN contains(t, 'event') OR contains(t, 'birthday') OR contains(t, 'retreat') THEN 'Event Booking'
       WHEN contains(t, 'pass') THEN 'Day Pass'
       WHEN contains(t, 'booking') THEN 'Event Booking'
       WHEN contains(t, 'gear upgrade') THEN 'Day Pass'
       ELSE 'Retail' END AS revenue_category
FROM d
"""


# ---------------------------------------------------------------- refund links

def link_refunds(refunds: DataFrame, sales: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Backward as-of link of each refund to sales of the same amount.

    Candidates are sales of equal amount 0 to ``lookback_days`` days before
    the refund; only the nearest such day counts.  The linked category is
    the commonest among that day's candidates (ties: alphabetically first).
    The sale side is first reduced to one row per (amount, day), so a
    popular price never fans out.
    """
    per_category = sales.groupBy("amount", "date", "revenue_category").agg(
        F.count(F.lit(1)).alias("_n"), F.min("transaction_id").alias("_first"))
    by_day = per_category.groupBy("amount", "date").agg(
        F.sum("_n").alias("n_candidates"), F.min("_first").alias("linked_sale_id"),
        F.min_by("revenue_category", F.struct(-F.col("_n"), F.col("revenue_category"))).alias("linked_category"))
    r = refunds.select("refund_id", F.col("date").alias("refund_date"), "amount")
    return nearest_earlier_match(
        r, by_day, left_day="refund_date", right_day="date", keys=["amount"],
        max_days=lookback_days, take=["n_candidates", "linked_sale_id", "linked_category"],
        id_col="refund_id")


def refund_links(spark: SparkSession, base: str) -> DataFrame:
    """Each succeeded refund linked to the nearest earlier sale of its amount."""
    sales = categorize(card_sales(read_table(spark, base, "payment_intents")))
    refunds = succeeded_refunds(read_table(spark, base, "card_refunds"))
    links = link_refunds(refunds, sales)
    return links.select(
        "refund_id", "refund_date", "amount", "linked_sale_id",
        F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        (F.coalesce("n_candidates", F.lit(0)) > 1).alias("is_fuzzy"))


REFUND_LINKS_SQL = """
WITH s AS (SELECT DISTINCT ON (id) id, (amount_received::DECIMAL(18,2)/100)::DECIMAL(18,2) AS amount,
                  to_timestamp(created)::DATE AS d
           FROM payment_intents WHERE status='succeeded' AND livemode),
r AS (SELECT DISTINCT ON (id) id, (amount::DECIMAL(18,2)/100)::DECIMAL(18,2) AS amount, to_timestamp(created)::DATE AS d
      FROM card_refunds WHERE status='succeeded'),
c AS (SELECT r.id AS rid, s.id AS sid, s.d AS sd FROM r JOIN s ON s.amount = r.amount AND s.d <= r.d AND s.d >= r.d - INTERVAL 7 DAY),
best AS (SELECT rid, max(sd) AS sd FROM c GROUP BY rid),
agg AS (SELECT c.rid, min(c.sid) AS sid, count(*) AS n FROM c JOIN best USING (rid, sd) GROUP BY c.rid)
SELECT r.id AS refund_id, r.d AS refund_date, r.amount, agg.sid AS linked_sale_id,
       coalesce(agg.n, 0)::BIGINT AS n_candidates, coalesce(agg.n, 0) > 1 AS is_fuzzy
FROM r LEFT JOIN agg ON agg.rid = r.id
"""


# ---------------------------------------------------------------- monthly reports

def net_revenue(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Gross sales, refunds, net and refund rate per month."""
    s = sales.select(month_of(F.col("date")).alias("month"),
                     F.when(F.col("amount") > 0, F.col("amount")).alias("gross_part"),
                     F.lit(None).cast(MONEY).alias("refund_part"))
    r = refunds.select(month_of(F.col("date")).alias("month"),
                       F.lit(None).cast(MONEY).alias("gross_part"),
                       (-F.col("amount")).cast(MONEY).alias("refund_part"))
    m = s.unionByName(r).groupBy("month").agg(
        money_sum(F.col("gross_part")).alias("gross"),
        money_sum(F.col("refund_part")).alias("refunds"))
    return m.select(
        "month", "gross", "refunds",
        (F.col("gross") + F.col("refunds")).cast(MONEY).alias("net"),
        F.when(F.col("gross") > 0,
               F.lit(100.0) * F.abs(F.col("refunds")).cast("double") / F.col("gross").cast("double"))
        .alias("refund_rate"))


def net_revenue_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly gross card sales, refunds, net revenue and refund rate."""
    sales = card_sales(read_table(spark, base, "payment_intents"))
    refunds = succeeded_refunds(read_table(spark, base, "card_refunds"))
    return net_revenue(sales, refunds)


NET_REVENUE_MONTHLY_SQL = """
WITH s AS (SELECT DISTINCT ON (id) date_trunc('month', to_timestamp(created)::DATE)::DATE AS month,
                  (amount_received::DECIMAL(18,2)/100)::DECIMAL(18,2) AS amount
           FROM payment_intents WHERE status='succeeded' AND livemode),
r AS (SELECT DISTINCT ON (id) date_trunc('month', to_timestamp(created)::DATE)::DATE AS month,
             (-(amount::DECIMAL(18,2))/100)::DECIMAL(18,2) AS amount
      FROM card_refunds WHERE status='succeeded'),
u AS (SELECT month, CASE WHEN amount > 0 THEN amount END AS g, NULL::DECIMAL(18,2) AS rf FROM s
      UNION ALL SELECT month, NULL, amount FROM r),
m AS (SELECT month, coalesce(sum(g), 0)::DECIMAL(18,2) AS gross, coalesce(sum(rf), 0)::DECIMAL(18,2) AS refunds FROM u GROUP BY month)
SELECT month, gross, refunds, (gross + refunds)::DECIMAL(18,2) AS net,
       CASE WHEN gross > 0 THEN 100.0 * abs(refunds)::DOUBLE / gross::DOUBLE END AS refund_rate
FROM m
"""


def monthly_revenue_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly card revenue, transactions, distinct payers, average ticket, spend per payer."""
    s = card_sales(read_table(spark, base, "payment_intents"))
    payer = F.lower(F.trim(F.col("name")))
    s = s.withColumn("payer", F.when(payer != "", payer))
    m = s.groupBy(month_of(F.col("date")).alias("month")).agg(
        money_sum(F.col("amount")).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("payer").alias("payers"))
    return m.select(
        "month", "revenue", "transactions", "payers",
        (F.col("revenue").cast("double") / F.col("transactions")).alias("avg_ticket"),
        F.when(F.col("payers") > 0, F.col("revenue").cast("double") / F.col("payers")).alias("per_payer"))


MONTHLY_REVENUE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT ON (id) date_trunc('month', to_timestamp(created)::DATE)::DATE AS month,
                  (amount_received::DECIMAL(18,2)/100)::DECIMAL(18,2) AS amount,
                  nullif(lower(trim(latest_charge.billing_name)), '') AS payer
           FROM payment_intents WHERE status='succeeded' AND livemode)
SELECT month, sum(amount)::DECIMAL(18,2) AS revenue, count(*) AS transactions, count(DISTINCT payer) AS payers,
       sum(amount)::DOUBLE / count(*) AS avg_ticket,
       CASE WHEN count(DISTINCT payer) > 0 THEN sum(amount)::DOUBLE / count(DISTINCT payer) END AS per_payer
FROM s GROUP BY month
"""


def period_over_period(series: DataFrame, period: str, value: str) -> DataFrame:
    """Change and percent change from the previous period present, best and worst marked.

    ``series`` is already aggregated to one row per period, so the global
    window orders a handful of rows, never a fact table.
    """
    w = Window.orderBy(period)
    prev = F.lag(value).over(w)
    whole = Window.partitionBy()
    return series.select(
        period, value,
        (F.col(value) - prev).cast(MONEY).alias("change"),
        F.when(prev != 0, F.lit(100.0) * (F.col(value) - prev).cast("double") / prev.cast("double"))
        .alias("pct_change"),
        (F.col(value) == F.max(value).over(whole)).alias("is_best"),
        (F.col(value) == F.min(value).over(whole)).alias("is_worst"))


def revenue_period_change(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change of card revenue with the best and worst month."""
    s = card_sales(read_table(spark, base, "payment_intents"))
    m = s.groupBy(month_of(F.col("date")).alias("month")).agg(
        money_sum(F.col("amount")).alias("revenue"))
    return period_over_period(m, "month", "revenue")


REVENUE_PERIOD_CHANGE_SQL = """
WITH s AS (SELECT DISTINCT ON (id) date_trunc('month', to_timestamp(created)::DATE)::DATE AS month,
                  (amount_received::DECIMAL(18,2)/100)::DECIMAL(18,2) AS amount
           FROM payment_intents WHERE status='succeeded' AND livemode),
m AS (SELECT month, sum(amount)::DECIMAL(18,2) AS revenue FROM s GROUP BY month),
l AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, revenue, (revenue - prev)::DECIMAL(18,2) AS change,
       CASE WHEN prev <> 0 THEN 100.0 * (revenue - prev)::DOUBLE / prev::DOUBLE END AS pct_change,
       revenue = (SELECT max(revenue) FROM m) AS is_best, revenue = (SELECT min(revenue) FROM m) AS is_worst
FROM l
"""

# Right-closed amount bins: (0,100], (100,200], ..., (2000,10000].
AMOUNT_EDGES = (0, 100, 200, 300, 500, 1000, 2000, 10000)


def amount_histogram(spark: SparkSession, base: str, edges=AMOUNT_EDGES) -> DataFrame:
    """Counts and totals of card sales per right-closed amount bin, empty bins included."""
    s = card_sales(read_table(spark, base, "payment_intents"))
    pairs = list(zip(edges[:-1], edges[1:]))
    low = None
    for lo, hi in pairs:
        cond = (F.col("amount") > lo) & (F.col("amount") <= hi)
        low = F.when(cond, F.lit(lo)) if low is None else low.when(cond, F.lit(lo))
    counted = s.select(low.alias("bin_low"), "amount").where(F.col("bin_low").isNotNull()) \
        .groupBy("bin_low").agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("total"))
    bins = spark.createDataFrame(pairs, "bin_low int, bin_high int")
    out = F.broadcast(bins).join(counted, "bin_low", "left")
    return out.select(
        "bin_low", "bin_high", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("total", F.lit(0)).cast(MONEY).alias("total"))


AMOUNT_HISTOGRAM_SQL = """
WITH s AS (SELECT DISTINCT ON (id) (amount_received::DECIMAL(18,2)/100)::DECIMAL(18,2) AS amount
           FROM payment_intents WHERE status='succeeded' AND livemode),
b AS (SELECT * FROM (VALUES (0,100),(100,200),(200,300),(300,500),(500,1000),(1000,2000),(2000,10000)) t(bin_low, bin_high))
SELECT b.bin_low, b.bin_high, count(s.amount)::BIGINT AS sales, coalesce(sum(s.amount), 0)::DECIMAL(18,2) AS total
FROM b LEFT JOIN s ON s.amount > b.bin_low AND s.amount <= b.bin_high
GROUP BY b.bin_low, b.bin_high
"""


def joining_fee_detection(spark: SparkSession, base: str) -> DataFrame:
    """Among new-membership payments, joining-fee signs by keyword and amount band."""
    s = card_sales(read_table(spark, base, "payment_intents"))
    low = F.lower(F.col("description"))
    s = s.where(low.contains("initial payment") | low.contains("new membership"))
    a = F.col("amount")
    b1 = (a >= 75) & (a <= 85)
    b2 = (a >= 135) & (a <= 150)
    return s.agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(low.contains("initial payment")).alias("initial_keyword"),
        F.count_if(b1).alias("band_75_85"),
        money_sum(F.when(b1, a)).alias("total_75_85"),
        F.count_if(b2).alias("band_135_150"),
        money_sum(F.when(b2, a)).alias("total_135_150"))


JOINING_FEE_DETECTION_SQL = """
WITH s AS (SELECT DISTINCT ON (id) lower(description) AS d, (amount_received::DECIMAL(18,2)/100)::DECIMAL(18,2) AS a
           FROM payment_intents WHERE status='succeeded' AND livemode),
n AS (SELECT * FROM s WHERE contains(d, 'initial payment') OR contains(d, 'new membership'))
SELECT count(*) AS payments, count(*) FILTER (WHERE contains(d, 'initial payment')) AS initial_keyword,
       count(*) FILTER (WHERE a BETWEEN 75 AND 85) AS band_75_85,
       coalesce(sum(a) FILTER (WHERE a BETWEEN 75 AND 85), 0)::DECIMAL(18,2) AS total_75_85,
       count(*) FILTER (WHERE a BETWEEN 135 AND 150) AS band_135_150,
       coalesce(sum(a) FILTER (WHERE a BETWEEN 135 AND 150), 0)::DECIMAL(18,2) AS total_135_150
FROM n
"""


def lapsed_payers(spark: SparkSession, base: str, early=config.EARLY_PERIOD,
                  late=config.LATE_PERIOD, n: int = 20) -> DataFrame:
    """Payers with sales in the early period and none in the late one, by mean payment."""
    s = card_sales(read_table(spark, base, "payment_intents"))
    s = s.withColumn("payer", F.lower(F.trim(F.col("billing_email")))).where(F.col("payer").isNotNull())
    in_early = F.col("date").between(F.lit(early[0]), F.lit(early[1]))
    in_late = F.col("date").between(F.lit(late[0]), F.lit(late[1]))
    per = s.groupBy("payer").agg(
        F.count_if(in_early).alias("early_sales"),
        F.avg(F.when(in_early, F.col("amount").cast("double"))).alias("mean_payment"),
        F.count_if(in_late).alias("late_sales"))
    lapsed = per.where((F.col("early_sales") > 0) & (F.col("late_sales") == 0))
    total = lapsed.agg(F.sum("mean_payment").alias("estimated_loss")).withColumn("_k", F.lit(1))
    top = lapsed.orderBy(F.col("mean_payment").desc(), F.col("payer")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("mean_payment").desc(), F.col("payer"))).cast("int"))
    out = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return out.select("rank", "payer", "early_sales", "mean_payment", "estimated_loss")


LAPSED_PAYERS_SQL = """
WITH s AS (SELECT DISTINCT ON (id) lower(trim(latest_charge.billing_email)) AS payer,
                  to_timestamp(created)::DATE AS d, (amount_received::DECIMAL(18,2)/100)::DOUBLE AS a
           FROM payment_intents WHERE status='succeeded' AND livemode),
p AS (SELECT payer, count(*) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS early_sales,
             avg(a) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS mean_payment,
             count(*) FILTER (WHERE d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS late_sales
      FROM s WHERE payer IS NOT NULL GROUP BY payer),
l AS (SELECT * FROM p WHERE early_sales > 0 AND late_sales = 0)
SELECT row_number() OVER (ORDER BY mean_payment DESC, payer)::INTEGER AS rank, payer, early_sales, mean_payment,
       (SELECT sum(mean_payment) FROM l) AS estimated_loss
FROM l ORDER BY mean_payment DESC, payer LIMIT 20
"""


def purchase_bursts(spark: SparkSession, base: str) -> DataFrame:
    """One-minute buckets per payer holding two or more day-pass card sales."""
    s = card_sales(read_table(spark, base, "payment_intents"))
    s = s.where(F.lower(F.col("description")).contains("day pass")) \
        .withColumn("payer", F.lower(F.trim(F.col("billing_email")))).where(F.col("payer").isNotNull())
    b = s.groupBy("payer", F.date_trunc("minute", F.col("created_at")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("sales"), money_sum(F.col("amount")).alias("amount"))
    return b.where(F.col("sales") >= 2)


PURCHASE_BURSTS_SQL = """
WITH s AS (SELECT DISTINCT ON (id) lower(trim(latest_charge.billing_email)) AS payer, to_timestamp(created) AS ts,
                  (amount_received::DECIMAL(18,2)/100)::DECIMAL(18,2) AS a, description
           FROM payment_intents WHERE status='succeeded' AND livemode)
SELECT payer, date_trunc('minute', ts) AS bucket, count(*) AS sales, sum(a)::DECIMAL(18,2) AS amount
FROM s WHERE contains(lower(description), 'day pass') AND payer IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""


def _sources(spark: SparkSession, base: str) -> DataFrame:
    card = card_sales(read_table(spark, base, "payment_intents")).select(
        "date", "amount", F.lit("card").alias("source"))
    pos = pos_revenue(read_table(spark, base, "pos_payments")).select(
        "date", "amount", F.lit("pos").alias("source"))
    return card.unionByName(pos)


def revenue_by_month_source(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue, transactions and mean amount per payment source."""
    m = _sources(spark, base).groupBy(month_of(F.col("date")).alias("month"), "source").agg(
        money_sum(F.col("amount")).alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    return m.withColumn("mean_amount", F.bround(F.col("revenue") / F.col("transactions"), 2).cast(MONEY))


_SOURCES_SQL = """
c AS (SELECT DISTINCT ON (id) to_timestamp(created)::DATE AS d, (amount_received::DECIMAL(18,2)/100)::DECIMAL(18,2) AS a, 'card' AS source
      FROM payment_intents WHERE status='succeeded' AND livemode),
pp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at::TIMESTAMPTZ DESC, amount_money.amount DESC) rn FROM pos_payments) WHERE rn = 1),
p AS (SELECT created_at::TIMESTAMPTZ::DATE AS d, (amount_money.amount::DECIMAL(18,2)/100)::DECIMAL(18,2) AS a, 'pos' AS source
      FROM pp WHERE status = 'COMPLETED'),
u AS (SELECT * FROM c UNION ALL SELECT * FROM p)
"""

REVENUE_BY_MONTH_SOURCE_SQL = "WITH " + _SOURCES_SQL + """
SELECT date_trunc('month', d)::DATE AS month, source, sum(a)::DECIMAL(18,2) AS revenue, count(*) AS transactions,
       round_even(sum(a) / count(*), 2)::DECIMAL(18,2) AS mean_amount
FROM u GROUP BY ALL
"""


def source_share_of_month(spark: SparkSession, base: str) -> DataFrame:
    """Each payment source's percentage of its month's revenue."""
    m = _sources(spark, base).groupBy(month_of(F.col("date")).alias("month"), "source").agg(
        money_sum(F.col("amount")).alias("revenue"))
    totals = m.groupBy("month").agg(F.sum("revenue").alias("_total"))
    out = m.join(totals, "month")
    return out.select("month", "source", "revenue",
                      F.when(F.col("_total") != 0,
                             F.lit(100.0) * F.col("revenue").cast("double") / F.col("_total").cast("double"))
                      .alias("share"))


SOURCE_SHARE_OF_MONTH_SQL = "WITH " + _SOURCES_SQL + """,
m AS (SELECT date_trunc('month', d)::DATE AS month, source, sum(a)::DECIMAL(18,2) AS revenue FROM u GROUP BY ALL)
SELECT month, source, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN 100.0 * revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY month))::DOUBLE END AS share
FROM m
"""
