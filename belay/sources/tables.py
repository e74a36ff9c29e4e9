"""Declared schemas of the landed tables and a reader that enforces them.

Schemas are declared, never inferred, so that ids stay integers, phones stay
text and timestamps stay instants whatever a given file happens to hold.
Each table lives at ``<base>/<name>.parquet`` (a file or a folder of files,
optionally partitioned, e.g. ``mail_webhooks`` by ``ingest_date``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from belay.session import ensure_utc, ship_package

_MONEY = "struct<amount: bigint>"

SCHEMAS: dict[str, str] = {
    "patrons": (
        "customer_id bigint, email string, phone string, first_name string, "
        "last_name string, birthday date, has_opted_in_to_marketing boolean, "
        "active_waiver_exists boolean, latest_waiver_expiration_date date, "
        "created_at timestamp"),
    "relationships": (
        "customer_id bigint, related_customer_id bigint, relationship string, "
        "created_at timestamp"),
    "contracts": (
        "membership_id bigint, membership_type_id bigint, owner_id bigint, "
        "name string, start_date date, end_date date, status string, "
        "interval string, billing_amount decimal(18,2), unfreeze_date date, "
        "upcoming_bill_dates array<date>, "
        "all_customers array<struct<member_id: bigint, customer_id: bigint, "
        "first_name: string, last_name: string, birthday: date>>"),
    "visits": (
        "checkin_id bigint, customer_id bigint, customer_first_name string, "
        "customer_last_name string, customer_email string, "
        "customer_birthday date, checkin_datetime timestamp, "
        "entry_method string, entry_method_description string, "
        "location_name string, free_entry_reason string, "
        "ingested_at timestamp"),
    "payment_intents": (
        "id string, created bigint, status string, livemode boolean, "
        "amount bigint, amount_received bigint, currency string, "
        "description string, "
        "latest_charge struct<id: string, captured: boolean, "
        "receipt_email: string, billing_name: string, billing_email: string, "
        "disputed: boolean>, "
        "last_payment_error struct<decline_code: string, message: string>"),
    "card_refunds": (
        "id string, charge string, amount bigint, created bigint, "
        "status string, reason string"),
    "pos_orders": (
        "id string, location_id string, state string, created_at string, "
        "line_items array<struct<uid: string, name: string, "
        "variation_name: string, quantity: string, "
        f"total_money: {_MONEY}, base_price_money: {_MONEY}, "
        f"total_tax_money: {_MONEY}, total_discount_money: {_MONEY}>>"),
    "pos_payments": (
        "id string, order_id string, created_at string, updated_at string, "
        f"status string, amount_money {_MONEY}, buyer_email_address string"),
    "sms_messages": (
        "message_sid string, date_sent timestamp, date_created timestamp, "
        "direction string, from_number string, to_number string, "
        "body string, status string"),
    "mail_webhooks": (
        "ingest_date string, received_at string, "
        "raw_event struct<event: string, email: string, timestamp: bigint, "
        "sg_message_id: string, sg_event_id: string, url: string, "
        "reason: string>"),
    "parties": (
        "party_id string, host_email string, host_phone string, "
        "child_name string, party_date string, party_time string, "
        "created_at timestamp"),
    "ad_insights": (
        "date date, ad_id bigint, campaign_id bigint, impressions bigint, "
        "clicks bigint, spend decimal(18,2), "
        "actions array<struct<action_type: string, value: bigint>>"),
    "mail_campaigns": (
        "campaign_id bigint, campaign_title string, subject_line string, "
        "status string, send_time timestamp, offer_type string, "
        "offer_amount string, offer_code string, "
        "recipients array<struct<email_address: string, status: string, "
        "activity: array<struct<action: string, timestamp: timestamp, url: string>>>>"),
    "book_entries": (
        "entry_id bigint, date date, type string, amount decimal(18,2), "
        "account string, vendor string, payment_type string, source string, "
        "fee decimal(18,2)"),
    "flag_events": (
        "event_id bigint, customer_id bigint, event_type string, "
        "flag_type string, event_time timestamp"),
    "pages": "page_id bigint, url string, html string",
    "party_rsvps": (
        "party_id string, rsvp_id string, guest_name string, "
        "attending string, num_adults int, num_kids int, email string, "
        "phone string, responded_at timestamp"),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table under its declared schema.

    Column pruning and filters applied later reach the Parquet scan.
    """
    ensure_utc(spark)
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]
