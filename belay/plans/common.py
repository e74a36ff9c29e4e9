"""Canonical views of the landed tables used by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belay.functions.dates import epoch_date, iso_timestamp
from belay.functions.money import cents_to_money
from belay.operators.dedupe import latest_per_key, one_per_key

SUCCEEDED = "succeeded"


def card_sales(intents: DataFrame) -> DataFrame:
    """Succeeded live-mode card payments, one per intent id.

    Rows equal in id are copies of one intent.  amount is amount_received in
    currency units; date is the UTC date of ``created``.
    """
    live = intents.where((F.col("status") == SUCCEEDED) & F.col("livemode"))
    live = one_per_key(live, ["id"])
    return live.select(
        F.col("id").alias("transaction_id"),
        F.col("created"),
        F.timestamp_seconds("created").alias("created_at"),
        epoch_date(F.col("created")).alias("date"),
        cents_to_money(F.col("amount_received")).alias("amount"),
        F.col("amount").alias("amount_cents"),
        F.col("amount_received").alias("received_cents"),
        F.col("description"),
        F.col("latest_charge.id").alias("charge_id"),
        F.col("latest_charge.billing_name").alias("name"),
        F.col("latest_charge.receipt_email").alias("receipt_email"),
        F.col("latest_charge.billing_email").alias("billing_email"),
        F.col("latest_charge.captured").alias("captured"),
        F.col("latest_charge.disputed").alias("disputed"),
    )


def succeeded_refunds(refunds: DataFrame) -> DataFrame:
    """Succeeded card refunds, one per id; ``amount`` positive."""
    ok = one_per_key(refunds.where(F.col("status") == SUCCEEDED), ["id"])
    return ok.select(
        F.col("id").alias("refund_id"),
        F.col("charge").alias("charge_id"),
        epoch_date(F.col("created")).alias("date"),
        F.timestamp_seconds("created").alias("created_at"),
        cents_to_money(F.col("amount")).alias("amount"),
        F.col("amount").alias("amount_cents"),
    )


def latest_pos_payments(payments: DataFrame) -> DataFrame:
    """Point-of-sale payments, the latest delivery per id (ties: larger amount)."""
    p = payments.withColumn("_updated", iso_timestamp(F.col("updated_at"))) \
        .withColumn("_amount", F.col("amount_money.amount"))
    return latest_per_key(p, ["id"], ["_updated", "_amount"]).drop("_updated", "_amount")


def pos_revenue(payments: DataFrame) -> DataFrame:
    """Completed point-of-sale payments with amount and UTC date."""
    p = latest_pos_payments(payments).where(F.col("status") == "COMPLETED")
    return p.select(
        F.col("id").alias("transaction_id"),
        F.to_date(iso_timestamp(F.col("created_at"))).alias("date"),
        cents_to_money(F.col("amount_money.amount")).alias("amount"),
    )


def completed_orders(orders: DataFrame) -> DataFrame:
    return one_per_key(orders.where(F.col("state") == "COMPLETED"), ["id"])


def checkins(visits: DataFrame, *columns: str) -> DataFrame:
    """One row per check-in, its latest delivery by ingested_at: the id and ``columns``.

    Among deliveries tied on ingested_at the greatest row wins, compared
    column by column.  What follows the last of ``columns`` in the table
    cannot change their values in that row, so it is neither read nor shuffled.
    """
    last = max(visits.columns.index(c) for c in columns)
    needed = [c for i, c in enumerate(visits.columns) if i <= last or c in ("checkin_id", "ingested_at")]
    return latest_per_key(visits.select(*needed), ["checkin_id"], ["ingested_at"]).select("checkin_id", *columns)


FAILED_STATUSES = ("requires_payment_method", "payment_failed", "canceled")
MEMBERSHIP_CHARGE_WORDS = ("membership", "renewal", "initial payment")


def membership_failures(intents: DataFrame) -> DataFrame:
    """Failed membership charges, one per intent, with the membership id."""
    low = F.lower(F.col("description"))
    cond = F.col("status").isin(*FAILED_STATUSES) & (
        low.contains("membership") | low.contains("renewal") | low.contains("initial payment"))
    f = one_per_key(intents.where(cond), ["id"])
    mid = F.regexp_extract(F.lower(F.col("description")), r"membership #(\d+)", 1)
    return f.select(
        F.col("id").alias("payment_intent_id"),
        F.when(mid != "", mid).cast("bigint").alias("membership_id"),
        F.col("description"),
        cents_to_money(F.col("amount")).alias("amount"),
        F.timestamp_seconds("created").alias("created"),
        F.col("status"),
        F.col("last_payment_error.decline_code").alias("decline_code"),
    )


def line_items(orders: DataFrame) -> DataFrame:
    """One row per order line with its 0-based position."""
    return orders.select(
        F.col("id").alias("order_id"), F.col("created_at"),
        F.posexplode("line_items").alias("pos", "line"))
