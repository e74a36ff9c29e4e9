"""Card revenue and expenses by accounting group, and settlements against landed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.functions.contacts import strip
from belay.functions.dates import month_of
from belay.functions.money import MONEY, cents_to_money
from belay.functions.text import first_match
from belay.operators.dedupe import one_per_key
from belay.plans.common import SUCCEEDED, card_sales
from belay.plans.revenue import CATEGORY_RULES, DEFAULT_CATEGORY
from belay.sources.tables import read_table

# Accounting group of each revenue category; the others keep their own name.
ACCOUNTING_GROUPS = {
    "Team": "Team & Programming",
    "Programming": "Team & Programming",
    "New Membership": "Memberships",
    "Membership Renewal": "Memberships",
}
# Expense group of an account: the first keyword that its lower-cased name contains.
EXPENSE_GROUPS = (
    ("payroll", "Staff"),
    ("wage", "Staff"),
    ("salar", "Staff"),
    ("rent", "Premises"),
    ("utilit", "Premises"),
    ("insurance", "Premises"),
    ("repair", "Premises"),
    ("advertis", "Marketing"),
    ("marketing", "Marketing"),
    ("fee", "Fees"),
)


def accounting_group_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Monthly card revenue and number of sales per accounting group."""
    rules = [(word, ACCOUNTING_GROUPS.get(category, category)) for word, category in CATEGORY_RULES]
    sales = card_sales(read_table(spark, base, "payment_intents"))
    return sales.groupBy(month_of(F.col("date")).alias("month"),
                         first_match(F.col("description"), rules, DEFAULT_CATEGORY).alias("accounting_group")).agg(
        F.sum("amount").cast(MONEY).alias("revenue"), F.count("*").alias("sales"))


def expense_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sum, number and mean of expenses per expense group and month; credits count as negative.

    Accounts that no keyword fits are a group of their own, and entries
    without an account are ``Unassigned``.
    """
    entries = one_per_key(read_table(spark, base, "book_entries").where("type = 'expense'"), ["entry_id"])
    account = strip(F.col("account"))
    named = F.when(account != "", account)
    group = F.coalesce(first_match(named, EXPENSE_GROUPS, None), F.initcap(named), F.lit("Unassigned"))
    return entries.groupBy(month_of(F.col("date")).alias("month"), group.alias("expense_group")).agg(
        F.sum("amount").cast(MONEY).alias("amount"), F.count("*").alias("entries"),
        F.avg("amount").cast(MONEY).alias("mean_amount"))


def settlement_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Landed card sales and refunds against the processor's settlements, whichever side has them."""
    charge = F.col("latest_charge.id")
    intents = one_per_key(read_table(spark, base, "payment_intents").where(
        (F.col("status") == SUCCEEDED) & F.col("livemode")), ["id"])
    charges = intents.where((F.col("amount_received") > 0) & charge.isNotNull()).select(
        charge.alias("source"), F.lit("charge").alias("type"), F.col("amount_received").alias("cents"))
    refunds = read_table(spark, base, "card_refunds").where(F.col("status") == SUCCEEDED).select(
        F.col("id").alias("source"), F.lit("refund").alias("type"), (-F.col("amount")).alias("cents"))
    landed = charges.union(refunds).groupBy("source", "type").agg(cents_to_money(F.sum("cents")).alias("landed_amount"))
    settled = read_table(spark, base, "book_entries") \
        .where(F.col("type").isin("charge", "refund") & F.col("source").isNotNull()).groupBy("source", "type").agg(
        F.sum("amount").cast(MONEY).alias("settled_amount"), F.sum(F.coalesce("fee", F.lit(0))).cast(MONEY).alias("fee"))
    status = (F.when(F.col("settled_amount").isNull(), "not_settled").when(F.col("landed_amount").isNull(), "not_landed")
              .when(F.col("landed_amount") == F.col("settled_amount"), "matched").otherwise("amount_differs"))
    return landed.join(settled, ["source", "type"], "full").select(
        "source", "type", "landed_amount", "settled_amount", "fee",
        (F.col("settled_amount") - F.col("fee")).cast(MONEY).alias("net_amount"), status.alias("status"))


SETTLEMENT_RECONCILE_SQL = """
WITH i AS (SELECT DISTINCT ON (id) * FROM payment_intents WHERE status = 'succeeded' AND livemode),
u AS (SELECT latest_charge.id AS source, 'charge' AS type, amount_received AS cents FROM i
      WHERE amount_received > 0 AND latest_charge.id IS NOT NULL
      UNION ALL SELECT id, 'refund', -amount FROM card_refunds WHERE status = 'succeeded'),
l AS (SELECT source, type, (sum(cents)::DECIMAL(20,2) / 100)::DECIMAL(18,2) AS landed FROM u GROUP BY ALL),
b AS (SELECT source, type, sum(amount)::DECIMAL(18,2) AS settled, sum(coalesce(fee, 0))::DECIMAL(18,2) AS fee
      FROM book_entries WHERE type IN ('charge', 'refund') AND source IS NOT NULL GROUP BY ALL)
SELECT source, type, landed AS landed_amount, settled AS settled_amount, fee, (settled - fee)::DECIMAL(18,2) AS net_amount,
       CASE WHEN settled IS NULL THEN 'not_settled' WHEN landed IS NULL THEN 'not_landed'
            WHEN landed = settled THEN 'matched' ELSE 'amount_differs' END AS status
FROM l FULL JOIN b USING (source, type)
"""
