"""Audiences: the customer timeline, rule flags, the audience run and outboxes.

The timeline is one event table per customer built from attributed card
and point-of-sale purchases, visits, plan starts and ends, and shared
passes.  Audience rules are aggregates over it (or over the landed tables
they need); every rule yields ``customer_id, flag_type, triggered_date,
priority`` plus a JSON ``flag_data`` payload.  All rule work is grouped by
customer with map-side combinable aggregates, so a customer with a huge
history never sits whole in one task or on the driver.

The audience run merges the new flags with the stored ones, expires old
ones, appends ``flag_set`` events (which later cooldowns read) and enrolls
customers with an A/B group into the experiment table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from belay import config
from belay.functions.contacts import email_key, is_missing_contact, last_ten_digits, name_norm, strip
from belay.functions.dates import midnight
from belay.functions.hashing import ab_basis, ab_group_of
from belay.operators.dedupe import latest_per_key
from belay.operators.sequence import previous_time
from belay.plans.common import card_sales, checkins, latest_pos_payments
from belay.plans.discounts import discount_flags
from belay.plans.graph import shared_passes
from belay.plans.identity import inherit_parent_contact
from belay.plans.memberships import active_membership_flag, active_on, roster, trial_purchase_flag, winback_flag
from belay.plans.parties import party_attendee_flag, party_headcount_flag, party_host_flag
from belay.plans.revenue import categorize, pos_sale_rows
from belay.plans.visits import TRANSFER_COLUMNS, parse_transfers
from belay.sources.parts import list_parts, read_parts, write_parts
from belay.sources.sinks import path_exists, read_log, warehouse, write_run_partition, write_table
from belay.sources.tables import read_table

FLAG_COLUMNS = ["customer_id", "flag_type", "triggered_date", "priority", "flag_data"]
CONTRACT_COLUMNS = ["customer_id", "flag_type", "triggered_date", "priority"]
TIMELINE_COLUMNS = ["customer_id", "event_date", "event_type", "event_source", "event_data"]

# Revenue categories and the timeline event each becomes; Team and Refund
# rows are not customer purchases.
PURCHASE_EVENTS = (
    ("Day Pass", "day_pass_purchase"),
    ("New Membership", "membership_purchase"),
    ("Membership Renewal", "membership_renewal"),
    ("Programming", "programming_purchase"),
    ("Event Booking", "event_booking"),
    ("Retail", "retail_purchase"),
)
# Timeline events that jobs of their own add.
ADDED_EVENTS = ("email_sent",)
# Flag types that never expire.
PERSISTENT_FLAGS = ("active_membership",)
FLAG_TTL_DAYS = 14
# Cooldown of each flag type in days: no new flag while a flag_set event of
# the type is this recent.
COOLDOWN_DAYS = {
    "first_visit_offer": 180, "second_visit_offer": 180, "returned_after_offer": 180,
    "trial_purchase": 14, "winback": 180, "ready_for_membership": 30,
    "party_host_7d": 7, "party_attendee_7d": 7, "party_headcount_6d": 7, "discount_sent": 30,
}
# Flags that carry an experiment group, and the experiment they enroll in.
EXPERIMENTS = {"first_visit_offer": "day_pass_offer", "second_visit_offer": "day_pass_offer"}
OFFER_FLAGS = ("first_visit_offer", "second_visit_offer")


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _as_timestamp(as_of: dt.date | dt.datetime) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime(as_of.year, as_of.month, as_of.day)


def _flags(df: DataFrame, flag_type: str, priority: str, triggered: Column, *data: str) -> DataFrame:
    payload = F.to_json(F.struct(*[F.col(c) for c in data])) if data else F.lit(None).cast("string")
    return df.select("customer_id", F.lit(flag_type).alias("flag_type"), triggered.alias("triggered_date"),
                     F.lit(priority).alias("priority"), payload.alias("flag_data"))


# ---------------------------------------------------------------- timeline

def _unique_lookup(df: DataFrame, key: Column) -> DataFrame:
    """One customer per key (the smallest id), so lookups never fan out."""
    return df.select(key.alias("_k"), "customer_id").where(F.col("_k").isNotNull() & (F.length("_k") > 0)) \
        .groupBy("_k").agg(F.min("customer_id").alias("customer_id"))


def attribute_sales(sales: DataFrame, patrons: DataFrame, contracts: DataFrame) -> DataFrame:
    """Card sales matched to a patron by fallback equi-joins.

    In order: billing name to full name (medium), ``membership #N`` to the
    plan owner, receipt email, billing email (high); the first that matches
    wins.  Every lookup side is reduced to one row per key first.
    """
    names = _unique_lookup(patrons, name_norm(F.col("first_name"), F.col("last_name")))
    emails = _unique_lookup(patrons, email_key(F.col("email")))
    owners = contracts.select(F.col("membership_id").cast("string").alias("_k"),
                              F.col("owner_id").alias("customer_id")).where(F.col("_k").isNotNull()) \
        .groupBy("_k").agg(F.min("customer_id").alias("customer_id"))
    mid = F.regexp_extract(F.lower(F.col("description")), r"membership #(\d+)", 1)
    probes = sales.select("transaction_id", F.explode(F.array(
        F.struct(F.lit(1).alias("rank"), F.lit("name").alias("kind"), name_norm(F.col("name"), F.lit(None)).alias("_k")),
        F.struct(F.lit(2).alias("rank"), F.lit("membership").alias("kind"), F.when(mid != "", mid).alias("_k")),
        F.struct(F.lit(3).alias("rank"), F.lit("email").alias("kind"), email_key(F.col("receipt_email")).alias("_k")),
        F.struct(F.lit(4).alias("rank"), F.lit("email").alias("kind"), email_key(F.col("billing_email")).alias("_k")),
    )).alias("p")).select("transaction_id", "p.*").where(F.col("_k").isNotNull() & (F.length("_k") > 0))
    lookups = names.select("_k", "customer_id", F.lit("name").alias("kind")) \
        .unionByName(owners.select("_k", "customer_id", F.lit("membership").alias("kind"))) \
        .unionByName(emails.select("_k", "customer_id", F.lit("email").alias("kind")))
    hits = probes.join(lookups, ["kind", "_k"])
    best = hits.groupBy("transaction_id").agg(F.min(F.struct("rank", "customer_id")).alias("_b"))
    best = best.select("transaction_id", F.col("_b.customer_id").alias("customer_id"),
                       F.when(F.col("_b.rank") == 1, "medium").otherwise("high").alias("confidence"),
                       F.element_at(F.array(F.lit("name"), F.lit("membership"), F.lit("receipt_email"),
                                            F.lit("billing_email")), F.col("_b.rank")).alias("matched_by"))
    return sales.join(best, "transaction_id")


def _event_type(category: Column) -> Column:
    expr = None
    for cat, event in PURCHASE_EVENTS:
        expr = F.when(category == cat, event) if expr is None else expr.when(category == cat, event)
    return expr


def purchase_events(intents: DataFrame, payments: DataFrame, orders: DataFrame,
                    patrons: DataFrame, contracts: DataFrame) -> DataFrame:
    card = attribute_sales(categorize(card_sales(intents)), patrons, contracts)
    card = card.select("customer_id", F.col("created_at").alias("event_date"),
                       _event_type(F.col("revenue_category")).alias("event_type"), F.lit("card").alias("event_source"),
                       F.to_json(F.struct("transaction_id", "description", "amount", "confidence", "matched_by"))
                       .alias("event_data"))
    lines = pos_sale_rows(payments, orders).withColumn("_text", F.concat_ws(" ", "item_name", "description"))
    lines = categorize(lines, text="_text")
    buyers = latest_pos_payments(payments).select(F.col("id").alias("payment_id"),
                                                  email_key(F.col("buyer_email_address")).alias("_k"))
    emails = _unique_lookup(patrons, email_key(F.col("email")))
    pos = lines.join(buyers, "payment_id").join(emails, "_k")
    pos = pos.select("customer_id", midnight(F.col("date")).alias("event_date"),
                     _event_type(F.col("revenue_category")).alias("event_type"), F.lit("pos").alias("event_source"),
                     F.to_json(F.struct("transaction_id", "description", F.col("total_amount").alias("amount"),
                                        "quantity")).alias("event_data"))
    return card.unionByName(pos).where(F.col("event_type").isNotNull())


def activity_events(visits: DataFrame, contracts: DataFrame, patrons: DataFrame, root: str) -> DataFrame:
    """Check-ins, plan starts and ends of owners, and shared-pass events."""
    v = checkins(visits, "location_name", *TRANSFER_COLUMNS).where(F.col("customer_id").isNotNull())
    visit_events = v.select(
        "customer_id", F.col("checkin_datetime").alias("event_date"), F.lit("checkin").alias("event_type"),
        F.lit("visits").alias("event_source"),
        F.to_json(F.struct("checkin_id", F.col("entry_method_description").alias("description"), "entry_method",
                           "location_name")).alias("event_data"))
    c = contracts.where(F.col("owner_id").isNotNull())
    payload = F.to_json(F.struct("membership_id", "name", "status", "billing_amount"))
    started = c.where(F.col("start_date").isNotNull()).select(
        F.col("owner_id").alias("customer_id"), midnight(F.col("start_date")).alias("event_date"),
        F.lit("membership_started").alias("event_type"), F.lit("contracts").alias("event_source"),
        payload.alias("event_data"))
    ended = c.where((F.col("status") == "END") & F.col("end_date").isNotNull()).select(
        F.col("owner_id").alias("customer_id"), midnight(F.col("end_date")).alias("event_date"),
        F.lit("membership_cancelled").alias("event_type"), F.lit("contracts").alias("event_source"),
        payload.alias("event_data"))
    edges = shared_passes(parse_transfers(v), patrons, root).where(F.col("interaction_type") == "shared_pass")
    user = F.when(F.col("customer_id_1") == F.col("purchaser_customer_id"), F.col("customer_id_2")) \
        .otherwise(F.col("customer_id_1"))
    e = edges.select(F.col("purchaser_customer_id").alias("purchaser"), user.alias("user"), "pass_type",
                     midnight(F.col("interaction_date")).alias("event_date"))
    shared = e.select(F.col("purchaser").alias("customer_id"), "event_date", F.lit("shared_pass").alias("event_type"),
                      F.lit("visits").alias("event_source"),
                      F.to_json(F.struct(F.col("user").alias("shared_with"), "pass_type")).alias("event_data"))
    received = e.select(F.col("user").alias("customer_id"), "event_date",
                        F.lit("received_shared_pass").alias("event_type"), F.lit("visits").alias("event_source"),
                        F.to_json(F.struct(F.col("purchaser").alias("shared_by"), "pass_type")).alias("event_data"))
    return visit_events.unionByName(started).unionByName(ended).unionByName(shared).unionByName(received)


def timeline(spark: SparkSession, base: str) -> DataFrame:
    t = read_table
    purchases = purchase_events(t(spark, base, "payment_intents"), t(spark, base, "pos_payments"),
                                t(spark, base, "pos_orders"), t(spark, base, "patrons"), t(spark, base, "contracts"))
    activity = activity_events(t(spark, base, "visits"), t(spark, base, "contracts"), t(spark, base, "patrons"), warehouse(spark, base))
    return purchases.unionByName(activity).select(*TIMELINE_COLUMNS)


def timeline_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The unified per-customer event timeline, stored by event type.

    Events that other jobs have added, such as mailings, stay as they are.
    """
    root = out.rstrip("/") if out else warehouse(spark, base)
    own = set(list_parts(spark, root, "timeline") or ()) - set(ADDED_EVENTS)
    write_parts(timeline(spark, base), root, "timeline", F.col("event_type"), replaced=own)
    return read_parts(spark, root, "timeline", set(list_parts(spark, root, "timeline")) - set(ADDED_EVENTS)).select(*TIMELINE_COLUMNS)


def stored_timeline(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The stored timeline without events that other jobs have added; it is built first if there is none yet."""
    root = out.rstrip("/") if out else warehouse(spark, base)
    own = set(list_parts(spark, root, "timeline") or ()) - set(ADDED_EVENTS)
    return read_parts(spark, root, "timeline", own).select(*TIMELINE_COLUMNS) if own else timeline_build(spark, base, out)


def add_to_timeline(events: DataFrame, root: str, event_type: str, key: Column) -> None:
    """Add those events of one type to the stored timeline that it does not hold yet.

    ``key`` tells the events of a customer apart, from the columns of the
    timeline.  Only the stored events of this type are read.
    """
    spark = events.sparkSession
    stored = read_parts(spark, root, "timeline", [event_type])
    if stored is not None:
        held = stored.select("customer_id", key.alias("_key"))
        events = events.withColumn("_key", key).join(held, ["customer_id", "_key"], "left_anti")
    write_parts(events.select(*TIMELINE_COLUMNS), root, "timeline", F.col("event_type"), replaced=[])


# ---------------------------------------------------------------- history

def _party(flag_data: Column) -> Column:
    """The party that a flag is about; empty for all other flags."""
    return F.coalesce(F.get_json_object(flag_data, "$.party_id"), F.lit(""))


def _recent_flag_sets(history: DataFrame | None, as_of: dt.datetime) -> DataFrame | None:
    """(customer_id, flag_type, party) of flags still in their cooldown on ``as_of``."""
    if history is None:
        return None
    party = _party(F.col("flag_data")) if "flag_data" in history.columns else F.lit("")
    h = history.where(F.col("event_type") == "flag_set").select("customer_id", "flag_type", party.alias("_party"), "event_date")
    days = F.coalesce(*[F.when(F.col("flag_type") == k, F.lit(v)) for k, v in COOLDOWN_DAYS.items()], F.lit(0))
    recent = h.where((F.col("event_date") <= _ts(as_of))
                     & (F.col("event_date") >= _ts(as_of) - F.make_dt_interval(days)))
    return recent.select("customer_id", "flag_type", "_party").distinct()


def apply_cooldown(flags: DataFrame, history: DataFrame | None, as_of: dt.datetime) -> DataFrame:
    """Leave out flags set again too soon; flags about a party are too soon for the same party only."""
    recent = _recent_flag_sets(history, as_of)
    if recent is None:
        return flags
    return flags.withColumn("_party", _party(F.col("flag_data"))) \
        .join(recent, ["customer_id", "flag_type", "_party"], "left_anti").select(*flags.columns)


# ---------------------------------------------------------------- offer rules

def _members_on(contracts: DataFrame, day: dt.date) -> DataFrame:
    """People listed on a contract active on ``day``."""
    return roster(contracts.where(active_on(F.lit(day)))).select("customer_id") \
        .where(F.col("customer_id").isNotNull()).distinct()


def _groups(patrons: DataFrame) -> DataFrame:
    value, _ = ab_basis(F.col("email"), F.col("phone"), F.col("customer_id"))
    return patrons.select("customer_id", ab_group_of(value).alias("ab_group")) \
        .groupBy("customer_id").agg(F.min("ab_group").alias("ab_group"))


def _deduplicated(visits: DataFrame) -> DataFrame:
    """Check-ins for all offer rules: with the same columns everywhere, Spark brings the deliveries together only once."""
    return checkins(visits, "customer_id", "checkin_datetime", "entry_method_description")


def _day_pass_visits(visits: DataFrame) -> DataFrame:
    v = _deduplicated(visits).where(F.col("customer_id").isNotNull())
    return v.where(F.coalesce(F.lower("entry_method_description").contains("day pass"), F.lit(False))) \
        .select("customer_id", F.col("checkin_datetime").alias("t"))


def recent_first_timers(visits: DataFrame, contracts: DataFrame, patrons: DataFrame,
                        as_of: dt.datetime, recent_hours: int = 72, quiet_days: int = 60) -> DataFrame:
    """Non-members whose latest day-pass visit is recent and first in ``quiet_days``, with their group.

    Two combinable aggregates: the latest day-pass visit at or before
    ``as_of`` per customer, then (joined back on the customer) the latest
    one before it.
    """
    d = _day_pass_visits(visits).where(F.col("t") <= _ts(as_of))
    latest = d.groupBy("customer_id").agg(F.max("t").alias("latest")) \
        .where(F.col("latest") >= _ts(as_of) - F.expr(f"INTERVAL {recent_hours} HOURS"))
    before = d.join(latest, "customer_id").where(F.col("t") < F.col("latest")) \
        .groupBy("customer_id").agg(F.max("t").alias("previous"))
    q = latest.join(before, "customer_id", "left").where(
        F.col("previous").isNull() | (F.col("previous") < F.col("latest") - F.expr(f"INTERVAL {quiet_days} DAYS")))
    q = q.join(_members_on(contracts, as_of.date()), "customer_id", "left_anti")
    g = q.join(_groups(patrons), "customer_id", "left")
    fallback = ab_group_of(F.col("customer_id").cast("string"))
    return g.withColumn("ab_group", F.coalesce("ab_group", fallback))


def visit_offer_flags(visits: DataFrame, contracts: DataFrame, patrons: DataFrame, as_of: dt.datetime,
                      history: DataFrame | None = None) -> DataFrame:
    """First-visit offers for group A and second-visit offers for group B."""
    q = recent_first_timers(visits, contracts, patrons, as_of)
    kind = F.when(F.col("ab_group") == "A", "first_visit_offer").otherwise("second_visit_offer")
    flags = q.select("customer_id", kind.alias("flag_type"), _ts(as_of).alias("triggered_date"),
                     F.lit("high").alias("priority"),
                     F.to_json(F.struct("ab_group", F.col("latest").alias("last_day_pass_visit"))).alias("flag_data"))
    return apply_cooldown(flags, history, as_of)


def _offer_query(spark: SparkSession, base: str, flag_type: str, as_of: dt.datetime, out: str | None) -> DataFrame:
    t = read_table
    flags = visit_offer_flags(t(spark, base, "visits"), t(spark, base, "contracts"), t(spark, base, "patrons"),
                              _as_timestamp(as_of)).where(F.col("flag_type") == flag_type)
    log_flag_events(flags, out or warehouse(spark, base), _as_timestamp(as_of), flag_type)
    return flags.select(*CONTRACT_COLUMNS)


def first_visit_offer(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF,
                      out: str | None = None) -> DataFrame:
    """Group-A recent first-time day-pass visitors; their flag_set events are logged."""
    return _offer_query(spark, base, "first_visit_offer", as_of, out)


def second_visit_offer(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF,
                       out: str | None = None) -> DataFrame:
    """Group-B recent first-time day-pass visitors; their flag_set events are logged."""
    return _offer_query(spark, base, "second_visit_offer", as_of, out)


_OFFER_SQL = r"""
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY checkin_id ORDER BY ingested_at DESC) rn FROM visits) WHERE rn = 1),
d AS (SELECT customer_id, checkin_datetime AS t FROM v
      WHERE customer_id IS NOT NULL AND contains(lower(entry_method_description), 'day pass')
        AND checkin_datetime <= TIMESTAMPTZ '2025-12-31 00:00:00+00'),
l AS (SELECT customer_id, max(t) AS latest FROM d GROUP BY 1),
m AS (SELECT DISTINCT u.customer_id AS cid FROM (SELECT unnest(all_customers) AS u, status, start_date, end_date FROM contracts)
      WHERE status = 'ACT' AND start_date <= DATE '2025-12-31' AND (end_date IS NULL OR end_date >= DATE '2025-12-31')),
q AS (SELECT l.customer_id FROM l
      WHERE latest >= TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 72 HOUR
        AND NOT EXISTS (SELECT 1 FROM d WHERE d.customer_id = l.customer_id AND d.t >= l.latest - INTERVAL 60 DAY AND d.t < l.latest)
        AND NOT EXISTS (SELECT 1 FROM m WHERE m.cid = l.customer_id)),
b AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e, regexp_replace(phone, '[^0-9]', '', 'g') AS ph
      FROM patrons),
h AS (SELECT q.customer_id,
             CASE WHEN b.e IS NOT NULL AND b.e <> '' THEN b.e WHEN b.ph IS NOT NULL AND b.ph <> '' THEN b.ph
                  ELSE q.customer_id::VARCHAR END AS val
      FROM q LEFT JOIN b USING (customer_id)),
g AS (SELECT customer_id, min(CASE WHEN ('0x' || right(md5(val), 1))::INTEGER % 10 <= 4 THEN 'A' ELSE 'B' END) AS grp
      FROM h GROUP BY 1)"""

FIRST_VISIT_OFFER_SQL = "WITH " + _OFFER_SQL + """
SELECT customer_id, 'first_visit_offer' AS flag_type, TIMESTAMPTZ '2025-12-31 00:00:00+00' AS triggered_date, 'high' AS priority
FROM g WHERE grp = 'A'
"""

SECOND_VISIT_OFFER_SQL = "WITH " + _OFFER_SQL + """
SELECT customer_id, 'second_visit_offer' AS flag_type, TIMESTAMPTZ '2025-12-31 00:00:00+00' AS triggered_date, 'high' AS priority
FROM g WHERE grp = 'B'
"""


def offers_sent(visits: DataFrame, contracts: DataFrame, patrons: DataFrame,
                quiet_days: int = 60) -> DataFrame:
    """When each group-B customer was sent a second-visit offer, derived from visit history.

    A daily run flags a group-B non-member on the day of a day-pass visit
    with no other day-pass visit in the ``quiet_days`` before it, so each
    such visit is an offer.  The previous visit comes from the hot-key safe
    ``previous_time`` operator; membership is checked on the visit day.
    """
    d = previous_time(_day_pass_visits(visits), "customer_id", "t")
    first = d.where(F.col("previous_t").isNull()
                    | (F.col("previous_t") < F.col("t") - F.expr(f"INTERVAL {quiet_days} DAYS")))
    spans = roster(contracts.where(F.col("status") == "ACT")).select(
        F.col("customer_id").alias("_cid"), "start_date", "end_date").where(F.col("start_date").isNotNull())
    inside = ((first.customer_id == spans._cid) & (F.to_date(first.t) >= spans.start_date)
              & (spans.end_date.isNull() | (F.to_date(first.t) <= spans.end_date)))
    first = first.join(spans, inside, "left_anti")
    g = first.join(_groups(patrons), "customer_id", "left") \
        .withColumn("ab_group", F.coalesce("ab_group", ab_group_of(F.col("customer_id").cast("string"))))
    return g.where(F.col("ab_group") == "B").select("customer_id", F.col("t").alias("offer_time"))


def returned_after_offer_flags(visits: DataFrame, contracts: DataFrame, patrons: DataFrame,
                               as_of: dt.datetime, history: DataFrame | None = None) -> DataFrame:
    """Second-visit offer recipients with a check-in after their latest offer, not members now.

    Visits meet the offers as one row per customer and day; single visits
    are compared on the day of the offer only.
    """
    offers = offers_sent(visits, contracts, patrons).where(F.col("offer_time") <= _ts(as_of)) \
        .groupBy("customer_id").agg(F.max("offer_time").alias("offer_time"))
    v = _deduplicated(visits).select("customer_id", F.col("checkin_datetime").alias("t")).where(F.col("t") <= _ts(as_of))
    v = v.withColumn("day", F.to_date("t"))
    daily = v.groupBy("customer_id", "day").agg(F.min("t").alias("t"), F.count(F.lit(1)).alias("n"))
    later = daily.join(offers, "customer_id").where(F.col("day") > F.to_date("offer_time"))
    same_day = v.withColumn("n", F.lit(1)).join(offers.withColumn("day", F.to_date("offer_time")), ["customer_id", "day"]) \
        .where(F.col("t") > F.col("offer_time"))
    back = later.unionByName(same_day).groupBy("customer_id", "offer_time").agg(
        F.min("t").alias("returned_at"), F.sum("n").alias("visits_since"))
    back = back.join(_members_on(contracts, as_of.date()), "customer_id", "left_anti")
    back = back.withColumn("days_to_return", F.datediff(F.to_date("returned_at"), F.to_date("offer_time")))
    flags = _flags(back, "returned_after_offer", "high", _ts(as_of), "offer_time", "returned_at",
                   "days_to_return", "visits_since")
    return apply_cooldown(flags, history, as_of)


def returned_after_offer_flag(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Offer recipients who came back after their second-visit offer, with days to return."""
    t = read_table
    f = returned_after_offer_flags(t(spark, base, "visits"), t(spark, base, "contracts"), t(spark, base, "patrons"),
                                   _as_timestamp(as_of))
    return f.select(*CONTRACT_COLUMNS, F.get_json_object("flag_data", "$.days_to_return").cast("int")
                    .alias("days_to_return"))


# ---------------------------------------------------------------- purchase rules

def ready_for_membership_flags(events: DataFrame, as_of: dt.datetime, days: int = 14,
                               history: DataFrame | None = None) -> DataFrame:
    """A day-pass purchase in the last ``days`` days and no membership purchase or renewal ever."""
    e = events.where(F.col("event_date") <= _ts(as_of))
    recent_pass = (F.col("event_type") == "day_pass_purchase") & \
        (F.col("event_date") >= _ts(as_of) - F.expr(f"INTERVAL {days} DAYS"))
    g = e.groupBy("customer_id").agg(
        F.count_if(recent_pass).alias("recent_passes"),
        F.max(F.when(recent_pass, F.col("event_date"))).alias("last_pass_purchase"),
        F.bool_or(F.col("event_type").isin("membership_purchase", "membership_renewal")).alias("_member"))
    g = g.where((F.col("recent_passes") > 0) & ~F.col("_member"))
    flags = _flags(g, "ready_for_membership", "high", _ts(as_of), "recent_passes", "last_pass_purchase")
    return apply_cooldown(flags, history, as_of)


def ready_for_membership_flag(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Customers with a recent day-pass purchase and no membership purchase ever."""
    t = read_table
    events = purchase_events(t(spark, base, "payment_intents"), t(spark, base, "pos_payments"),
                             t(spark, base, "pos_orders"), t(spark, base, "patrons"), t(spark, base, "contracts"))
    f = ready_for_membership_flags(events, _as_timestamp(as_of))
    return f.select(*CONTRACT_COLUMNS, F.get_json_object("flag_data", "$.recent_passes").cast("int")
                    .alias("recent_passes"))


# ---------------------------------------------------------------- set segments

OPT_IN_WORDS = ("opt in", "optin", "start", "unstop")


def keyword_texters(patrons: DataFrame, messages: DataFrame) -> DataFrame:
    """Patrons whose phone matches (last ten digits) the sender of an inbound opt-in text."""
    body = F.lower(strip(F.col("body")))
    opted = body.isin("y", "yes") | F.greatest(*[body.contains(w) for w in OPT_IN_WORDS])
    ins = messages.where((F.col("direction") == "inbound") & opted) \
        .select(last_ten_digits(F.col("from_number")).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    p = patrons.select("customer_id", last_ten_digits(F.col("phone")).alias("_k"))
    return p.join(ins, "_k").select("customer_id")


def segment_by_sets(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF,
                    history: DataFrame | None = None) -> DataFrame:
    """Opt-in texters INTERSECT day- or entry-pass users EXCEPT owners of an active plan.

    With a flag history, customers flagged in the last 180 days are
    removed as well.
    """
    t = read_table
    texters = keyword_texters(t(spark, base, "patrons"), t(spark, base, "sms_messages"))
    v = checkins(t(spark, base, "visits"), "customer_id", "entry_method_description")
    desc = F.lower(F.col("entry_method_description"))
    users = v.where(F.coalesce(desc.contains("day pass") | desc.contains("entry pass"), F.lit(False))) \
        .select("customer_id")
    owners = t(spark, base, "contracts").where(F.col("status") == "ACT").select(F.col("owner_id").alias("customer_id"))
    seg = texters.intersect(users).subtract(owners)
    if history is not None:
        recent = history.where((F.col("event_type") == "flag_set")
                               & (F.col("event_date") >= _ts(_as_timestamp(as_of)) - F.expr("INTERVAL 180 DAYS"))) \
            .select("customer_id")
        seg = seg.subtract(recent)
    return seg.where(F.col("customer_id").isNotNull())


SEGMENT_BY_SETS_SQL = r"""
WITH m AS (SELECT from_number, lower(regexp_replace(body, '^\s+|\s+$', '', 'g')) AS b FROM sms_messages WHERE direction = 'inbound'),
k AS (SELECT DISTINCT right(regexp_replace(from_number, '[^0-9]', '', 'g'), 10) AS d FROM m
      WHERE b IN ('y', 'yes') OR regexp_matches(b, 'opt in|optin|start|unstop')),
t AS (SELECT customer_id FROM patrons p JOIN k ON right(regexp_replace(p.phone, '[^0-9]', '', 'g'), 10) = k.d
      WHERE length(regexp_replace(p.phone, '[^0-9]', '', 'g')) >= 10),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY checkin_id ORDER BY ingested_at DESC) rn FROM visits) WHERE rn = 1),
u AS (SELECT customer_id FROM v WHERE contains(lower(entry_method_description), 'day pass') OR contains(lower(entry_method_description), 'entry pass'))
SELECT customer_id FROM (SELECT customer_id FROM t INTERSECT SELECT customer_id FROM u
                         EXCEPT SELECT owner_id FROM contracts WHERE status = 'ACT') WHERE customer_id IS NOT NULL
"""


# ---------------------------------------------------------------- evaluation

def evaluate_rules(spark: SparkSession, base: str, as_of: dt.datetime,
                   history: DataFrame | None = None) -> DataFrame:
    """All audience rules on ``as_of``, as one flag table ordered by priority then date."""
    t = read_table
    visits, contracts, patrons = t(spark, base, "visits"), t(spark, base, "contracts"), t(spark, base, "patrons")
    day = as_of.date()
    events = purchase_events(t(spark, base, "payment_intents"), t(spark, base, "pos_payments"),
                             t(spark, base, "pos_orders"), patrons, contracts)

    def pack(df: DataFrame, *data: str) -> DataFrame:
        payload = F.to_json(F.struct(*[F.col(c) for c in data])) if data else F.lit(None).cast("string")
        return df.select(*CONTRACT_COLUMNS, payload.alias("flag_data"))

    parts = [
        ready_for_membership_flags(events, as_of, history=history),
        visit_offer_flags(visits, contracts, patrons, as_of, history),
        returned_after_offer_flags(visits, contracts, patrons, as_of, history),
        apply_cooldown(pack(trial_purchase_flag(spark, base, day)), history, as_of),
        apply_cooldown(pack(winback_flag(spark, base, day)), history, as_of),
        apply_cooldown(pack(party_host_flag(spark, base, day), "party_id"), history, as_of),
        apply_cooldown(pack(party_attendee_flag(spark, base, day), "party_id"), history, as_of),
        apply_cooldown(pack(party_headcount_flag(spark, base, day), "party_id", "yes_count"), history, as_of),
        apply_cooldown(pack(discount_flags(t(spark, base, "mail_campaigns"), patrons, t(spark, base, "flag_events"), as_of),
                            "campaign_id", "offer_code"), history, as_of),
        pack(active_membership_flag(spark, base, as_of), "plans", "plan_names"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*FLAG_COLUMNS)


def merge_and_expire(old: DataFrame | None, new: DataFrame, as_of: dt.datetime,
                     ttl_days: int = FLAG_TTL_DAYS) -> DataFrame:
    """Newest flag per (customer, type); non-persistent flags older than ``ttl_days`` midnights drop out."""
    both = new.withColumn("added_at", _ts(as_of))
    if old is not None:
        both = old.unionByName(both)
    kept = latest_per_key(both, ["customer_id", "flag_type"], ["added_at", "triggered_date"])
    cutoff = _ts(dt.datetime.combine(as_of.date() - dt.timedelta(days=ttl_days), dt.time()))
    return kept.where(F.col("flag_type").isin(*PERSISTENT_FLAGS) | (F.col("added_at") >= cutoff))


def flag_set_events(flags: DataFrame, as_of: dt.datetime) -> DataFrame:
    return flags.select("customer_id", F.lit("flag_set").alias("event_type"), "flag_type",
                        _ts(as_of).alias("event_date"), "flag_data")


def log_flag_events(flags: DataFrame, root: str, as_of: dt.datetime, job: str) -> None:
    """Log a flag_set event, timed ``as_of``, for each flag that ``job`` sets."""
    write_run_partition(flag_set_events(flags, as_of), root.rstrip("/"), "flag_events", as_of.date(), job)


def enroll_experiments(entries: DataFrame | None, flags: DataFrame, as_of: dt.datetime,
                       only_new: bool = False) -> DataFrame:
    """One entry per customer and experiment for flags carrying a group; the first entry stands.

    Returns the stored entries plus the new ones, or with ``only_new`` just
    the new ones (to append to the log).
    """
    exp = F.coalesce(*[F.when(F.col("flag_type") == k, F.lit(v)) for k, v in EXPERIMENTS.items()])
    cand = flags.where(F.col("flag_type").isin(*EXPERIMENTS)).select(
        "customer_id", exp.alias("experiment"), F.get_json_object("flag_data", "$.ab_group").alias("ab_group"),
        "flag_type", _ts(as_of).alias("entered_at"))
    cand = latest_per_key(cand, ["customer_id", "experiment"], ["entered_at", "flag_type"], newest=False)
    if entries is None:
        return cand
    fresh = cand.join(entries.select("customer_id", "experiment"), ["customer_id", "experiment"], "left_anti")
    return fresh if only_new else entries.unionByName(fresh)


def audience_run(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF,
                 out: str | None = None) -> DataFrame:
    """Evaluate every rule, merge and expire flags, log flag events, enroll experiments.

    Cooldowns read the flag event log (earlier run days).  The live flags are
    stored as this day's partition of the ``live_flags`` log, merged with
    those of the last earlier day; the run's flag_set events and
    new experiment entries go to logs of their own, under ``out`` (or the
    warehouse).  Rerunning a day replaces only that day's rows.  Returns the
    live flags.
    """
    as_of = _as_timestamp(as_of)
    root = out.rstrip("/") if out else warehouse(spark, base)
    history = read_log(spark, root, "flag_events")
    if history is not None:
        history = history.where(F.col("run_date") != F.lit(as_of.date()))
    new = evaluate_rules(spark, base, as_of, history)
    new_path = write_table(new, root, "flags_new")
    new = spark.read.parquet(new_path)
    merged = merge_and_expire(_stored_flags(spark, root, as_of.date() - dt.timedelta(days=1)), new, as_of)
    flags_path = write_run_partition(merged, root, "live_flags", as_of.date())
    write_run_partition(flag_set_events(new, as_of), root, "flag_events", as_of.date())
    entries = read_log(spark, root, "experiment_entries")
    if entries is not None:
        entries = entries.where(F.col("run_date") != F.lit(as_of.date())).drop("run_date")
    fresh = enroll_experiments(entries, new, as_of, only_new=True)
    write_run_partition(fresh, root, "experiment_entries", as_of.date())
    return spark.read.parquet(flags_path)


def _stored_flags(spark: SparkSession, root: str, day: dt.date) -> DataFrame | None:
    """The live flags that the last run on or before ``day`` has stored."""
    stored = read_log(spark, root, "live_flags")
    if stored is None:
        return None
    last = stored.where(F.col("run_date") <= F.lit(day)).agg(F.max("run_date")).first()[0]
    return None if last is None else stored.where(F.col("run_date") == F.lit(last)).drop("run_date")


def live_flags(spark: SparkSession, base: str, as_of: dt.datetime, out: str | None = None) -> DataFrame:
    """The flags that live on ``as_of``, set on that day or before.

    Read from what the audience run of the day has stored; without one, it is run first.
    """
    root = out.rstrip("/") if out else warehouse(spark, base)
    if not path_exists(spark, f"{root}/live_flags/run_date={as_of.date()}"):
        audience_run(spark, base, as_of, out)
    return _stored_flags(spark, root, as_of.date())


# ---------------------------------------------------------------- synced state

def tag_of(flag_type: Column) -> Column:
    """Tag name of a flag type: underscores become hyphens."""
    return F.translate(flag_type, "_", "-")


def tagged_on(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """customer_id and flag_type of the tags that the store holds on ``as_of``: synced, and not expired since."""
    return events.where((F.col("event_type") == "flag_synced") & (F.col("event_time") <= _ts(as_of))
                        & (F.col("event_time") >= _ts(as_of - dt.timedelta(days=FLAG_TTL_DAYS)))) \
        .select("customer_id", "flag_type").distinct()


def diff_flag_state(desired: DataFrame, current: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Tags to set (desired EXCEPT current) and to clear (current EXCEPT desired), as history rows."""
    d = desired.select("customer_id", "tag").distinct()
    c = current.select("customer_id", "tag").distinct()
    sets = d.subtract(c).withColumn("action", F.lit("set"))
    clears = c.subtract(d).withColumn("action", F.lit("clear"))
    return sets.unionByName(clears).withColumn("changed_at", _ts(as_of))


def flag_state_diff(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF,
                    current: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Tags to set and clear so the synced state matches the flags that live today.

    ``current`` is the synced (customer_id, tag) state.  By default it is
    the state the last earlier run day left in the ``synced_tags`` log under
    ``out`` (or the warehouse), and before the first one what the landed flag
    log says was synced by the day before.  The
    desired state is stored as this day's ``synced_tags`` partition and the
    changes as this day's ``tag_history`` partition, so rerunning a day
    recomputes the same changes against the same earlier state.
    """
    as_of = _as_timestamp(as_of)
    day = as_of.date()
    root = out.rstrip("/") if out else warehouse(spark, base)
    desired = live_flags(spark, base, as_of, out).select("customer_id", tag_of(F.col("flag_type")).alias("tag")) \
        .distinct()
    if current is None:
        synced = read_log(spark, root, "synced_tags")
        if synced is not None:
            last = synced.where(F.col("run_date") < F.lit(day)).agg(F.max("run_date")).first()[0]
            if last is not None:
                current = synced.where(F.col("run_date") == F.lit(last)).select("customer_id", "tag")
    if current is None:
        current = tagged_on(read_table(spark, base, "flag_events"), as_of - dt.timedelta(days=1)) \
            .select("customer_id", tag_of(F.col("flag_type")).alias("tag"))
    changes = diff_flag_state(desired, current, as_of).checkpoint()
    write_run_partition(changes, root, "tag_history", day)
    write_run_partition(desired, root, "synced_tags", day)
    return changes


# ---------------------------------------------------------------- outboxes

def _contacts(patrons: DataFrame) -> DataFrame:
    e = email_key(F.col("email"))
    return patrons.select("customer_id", F.when(~is_missing_contact(e) & e.contains("@"), e).alias("email"),
                          F.when(~is_missing_contact(F.col("phone")), F.col("phone")).alias("phone"),
                          "first_name", "last_name")


def export_audience(flags: DataFrame, patrons: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Per flag type: latest trigger per customer, one row per email, emails already tagged skipped.

    An email shared by several customers keeps the oldest trigger for the
    offer flags (the first person offered) and the newest for the others.
    """
    latest = flags.groupBy("customer_id", "flag_type").agg(F.max("triggered_date").alias("triggered_date"))
    j = latest.join(_contacts(patrons), "customer_id").where(F.col("email").isNotNull())
    is_offer = F.col("flag_type").isin(*OFFER_FLAGS)
    order = F.when(is_offer, -F.unix_micros("triggered_date")).otherwise(F.unix_micros("triggered_date"))
    j = j.withColumn("_o", order)
    one = latest_per_key(j.select("email", "flag_type", "_o", "customer_id", "first_name", "last_name",
                                  "triggered_date"), ["email", "flag_type"], ["_o", "customer_id"])
    if existing is not None:
        one = one.join(existing.select(email_key(F.col("email")).alias("email"), "flag_type"),
                       ["email", "flag_type"], "left_anti")
    return one.select("flag_type", "email", F.coalesce("first_name", F.lit("")).alias("first_name"),
                      F.coalesce("last_name", F.lit("")).alias("last_name"), "customer_id",
                      F.date_format("triggered_date", "yyyy-MM-dd").alias("triggered_date"),
                      tag_of(F.col("flag_type")).alias("tag"))


def audience_export(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Mailing-list import rows for every flag that lives on ``as_of``, without emails that have the tag already."""
    as_of = _as_timestamp(as_of)
    patrons = read_table(spark, base, "patrons")
    tagged = tagged_on(read_table(spark, base, "flag_events"), as_of).join(patrons.select("customer_id", "email"), "customer_id")
    return export_audience(live_flags(spark, base, as_of), patrons, tagged)


def export_profiles(flags: DataFrame, patrons: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per reachable patron: a boolean per flag type and their active plan fields."""
    types = sorted(set(COOLDOWN_DAYS) | set(PERSISTENT_FLAGS))
    per = flags.groupBy("customer_id").agg(*[F.bool_or(F.col("flag_type") == t).alias(f"has_{t}") for t in types])
    plans = contracts.where(F.col("status") == "ACT").groupBy(F.col("owner_id").alias("customer_id")).agg(
        F.min_by("name", F.struct("start_date", "membership_id")).alias("plan_name"),
        F.min("start_date").alias("plan_start"), F.sum("billing_amount").alias("plan_billing"))
    c = _contacts(patrons).where(F.col("email").isNotNull() | F.col("phone").isNotNull())
    out = c.join(per, "customer_id", "left").join(plans, "customer_id", "left")
    return out.select("customer_id", "email", "phone", "first_name", "last_name",
                      *[F.coalesce(f"has_{t}", F.lit(False)).alias(f"has_{t}") for t in types],
                      "plan_name", "plan_start", "plan_billing")


def profile_export(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Marketing profile outbox with flag booleans and active plan fields."""
    flags = live_flags(spark, base, _as_timestamp(as_of))
    return export_profiles(flags, read_table(spark, base, "patrons"), read_table(spark, base, "contracts"))


def export_tags(flags: DataFrame, patrons: DataFrame, list_id: str | None = None) -> DataFrame:
    """Subscriber tags keyed by MD5 of the lower-cased email, each with a '-sent' twin."""
    c = _contacts(patrons).where(F.col("email").isNotNull())
    f = flags.select("customer_id", tag_of(F.col("flag_type")).alias("tag")).distinct().join(c, "customer_id")
    tags = f.select("customer_id", "email", F.explode(F.array(F.col("tag"), F.concat("tag", F.lit("-sent"))))
                    .alias("tag"))
    return tags.select(F.md5("email").alias("subscriber_hash"), "email", "tag", "customer_id",
                       F.lit(list_id).cast("string").alias("list_id")).distinct()


def tag_export(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Tag outbox for the flags the rules give on ``as_of``."""
    flags = live_flags(spark, base, _as_timestamp(as_of))
    return export_tags(flags, read_table(spark, base, "patrons"))


# ---------------------------------------------------------------- reachability and journeys

def reachability(flags: DataFrame, patrons: DataFrame, relations: DataFrame) -> DataFrame:
    """Per flag type: audience and the share reachable by email, phone, both or neither.

    ``with_parents`` counts those reachable once a missing email or phone
    is taken from a declared parent; ``gain`` is the difference.
    """
    own = _contacts(patrons).select("customer_id", F.col("email").isNotNull().alias("e"),
                                    F.col("phone").isNotNull().alias("p"))
    filled = inherit_parent_contact(patrons, relations)
    fe = email_key(F.col("email"))
    inherited = filled.select("customer_id", (~is_missing_contact(fe) & fe.contains("@")).alias("e2"),
                              (~is_missing_contact(F.col("phone"))).alias("p2"))
    audience = flags.select("customer_id", "flag_type").distinct()
    j = audience.join(own, "customer_id", "left").join(inherited, "customer_id", "left")
    e, p = F.coalesce("e", F.lit(False)), F.coalesce("p", F.lit(False))
    e2, p2 = F.coalesce("e2", F.lit(False)), F.coalesce("p2", F.lit(False))
    g = j.groupBy("flag_type").agg(
        F.count(F.lit(1)).alias("audience"),
        F.count_if(e & ~p).alias("email_only"), F.count_if(p & ~e).alias("phone_only"),
        F.count_if(e & p).alias("both"), F.count_if(~e & ~p).alias("neither"),
        F.count_if(e | p).alias("reachable"), F.count_if(e2 | p2).alias("with_parents"))
    pct = lambda c: (F.lit(100.0) * F.col(c) / F.col("audience")).alias(f"{c}_pct")
    return g.select("flag_type", "audience", "email_only", "phone_only", "both", "neither", "reachable",
                    "with_parents", (F.col("with_parents") - F.col("reachable")).alias("gain"),
                    pct("email_only"), pct("phone_only"), pct("both"), pct("neither"), pct("reachable"))


def audience_reachability(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Reach of each flag type's audience on ``as_of``, and the gain from parent contacts."""
    flags = live_flags(spark, base, _as_timestamp(as_of))
    return reachability(flags, read_table(spark, base, "patrons"), read_table(spark, base, "relationships"))


TRIAL_PASS_WORDS = ("2 week", "2-week", "two week")


def journey_funnel(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Per trial-pass visitor: first trial visit, later visits, flagged, mail delivered, opened.

    Stage booleans are cumulative: a later stage counts only when the
    earlier ones hold.  Mail comes from delivery webhooks matched on the
    visitor's email.  One more row, with a null customer_id, holds the
    number of visitors reaching each stage.
    """
    as_of = _as_timestamp(as_of)
    v = checkins(read_table(spark, base, "visits"),
                 "customer_id", "customer_email", "checkin_datetime", "entry_method_description").where(F.col("checkin_datetime") <= _ts(as_of))
    desc = F.lower(F.col("entry_method_description"))
    trial = F.lit(False)
    for w in TRIAL_PASS_WORDS:
        trial = trial | F.coalesce(desc.contains(w), F.lit(False))
    per = v.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min(F.when(trial, F.col("checkin_datetime"))).alias("first_trial_visit"),
        F.max_by(email_key(F.col("customer_email")), "checkin_datetime").alias("_visit_email"))
    per = per.where(F.col("first_trial_visit").isNotNull())
    later = v.join(per.select("customer_id", "first_trial_visit"), "customer_id") \
        .where(F.col("checkin_datetime") > F.col("first_trial_visit")) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("later_visits"))
    ever = read_table(spark, base, "flag_events").where((F.col("event_type") == "flag_set") & (F.col("event_time") <= _ts(as_of)))
    flags = live_flags(spark, base, as_of).select("customer_id").union(ever.select("customer_id")).distinct().withColumn("flagged", F.lit(True))
    emails = _contacts(read_table(spark, base, "patrons")).select("customer_id", F.col("email").alias("_p_email"))
    mail = read_table(spark, base, "mail_webhooks").select(
        email_key(F.col("raw_event.email")).alias("_e"), F.col("raw_event.event").alias("ev"))
    mail = mail.groupBy("_e").agg(F.count_if(F.col("ev") == "delivered").alias("emails_delivered"),
                                  F.count_if(F.col("ev") == "open").alias("emails_opened"))
    j = per.join(later, "customer_id", "left").join(flags, "customer_id", "left").join(emails, "customer_id", "left")
    j = j.withColumn("_e", F.coalesce("_p_email", "_visit_email")).join(mail, "_e", "left")
    returned = F.coalesce("later_visits", F.lit(0)) > 0
    flagged = returned & F.coalesce("flagged", F.lit(False))
    delivered = flagged & (F.coalesce("emails_delivered", F.lit(0)) > 0)
    opened = delivered & (F.coalesce("emails_opened", F.lit(0)) > 0)
    rows = j.select("customer_id", "first_trial_visit", F.coalesce("later_visits", F.lit(0)).alias("later_visits"),
                    returned.alias("returned"), flagged.alias("flagged"), delivered.alias("emailed"),
                    opened.alias("opened"))
    stages = ["returned", "flagged", "emailed", "opened"]
    totals = rows.agg(F.count(F.lit(1)).alias("visitors"), F.sum("later_visits").alias("later_visits"),
                      *[F.count_if(c).alias(f"{c}_count") for c in stages])
    counts = ["visitors"] + [f"{c}_count" for c in stages]
    per_visitor = rows.select(*rows.columns, *[F.lit(None).cast("bigint").alias(c) for c in counts])
    total_row = totals.select(F.lit(None).cast("bigint").alias("customer_id"),
                              F.lit(None).cast("timestamp").alias("first_trial_visit"),
                              F.col("later_visits").cast("bigint").alias("later_visits"),
                              *[F.lit(None).cast("boolean").alias(c) for c in stages], *counts)
    return per_visitor.withColumn("later_visits", F.col("later_visits").cast("bigint")).unionByName(total_row)


# ---------------------------------------------------------------- custom rules

@dataclass(frozen=True)
class AudienceRule:
    """A user-supplied audience rule: a reduction of one customer's events to at most one flag.

    ``events`` selects the events the rule looks at; ``aggregates`` reduce
    them per customer (any Spark aggregate, including the order-aware
    ``max_by`` / ``min_by`` and aggregates of ``previous_event_date``, the
    time of the customer's previous event of the same type); ``condition``
    over those aggregates decides whether the customer is flagged and
    ``triggered`` dates the flag.  Aggregates are combined map-side, so a
    customer with many events is never gathered in one place.  A rule with
    ``enabled=False`` is skipped.
    """

    flag_type: str
    priority: str
    aggregates: Callable[[dt.datetime], dict[str, Column]]
    condition: Callable[[dt.datetime], Column]
    triggered: Callable[[dt.datetime], Column]
    events: Callable[[dt.datetime], Column] | None = None
    enabled: bool = True


def run_custom_rules(events: DataFrame, rules: Sequence[AudienceRule], as_of: dt.datetime) -> DataFrame:
    """Flags of every enabled rule over ``events`` (customer_id, event_date, event_type, ...)."""
    e = events.where(F.col("event_date") <= _ts(as_of))
    if "previous_event_date" not in e.columns:
        keyed = e.withColumn("_key", F.concat_ws("|", F.col("customer_id").cast("string"), "event_type"))
        e = previous_time(keyed.withColumnRenamed("event_date", "t"), "_key", "t") \
            .withColumnRenamed("t", "event_date").withColumnRenamed("previous_t", "previous_event_date").drop("_key")
    out = None
    for rule in rules:
        if not rule.enabled:
            continue
        scope = e if rule.events is None else e.where(rule.events(as_of))
        aggs = rule.aggregates(as_of)
        g = scope.groupBy("customer_id").agg(*[c.alias(n) for n, c in aggs.items()])
        g = g.where(rule.condition(as_of))
        f = _flags(g.withColumn("_t", rule.triggered(as_of)), rule.flag_type, rule.priority, F.col("_t"), *aggs)
        out = f if out is None else out.unionByName(f)
    if out is None:
        return events.sparkSession.createDataFrame([], "customer_id bigint, flag_type string, "
                                                       "triggered_date timestamp, priority string, flag_data string")
    return out


def _within(as_of: dt.datetime, days: int) -> Column:
    return F.col("event_date") >= _ts(as_of) - F.make_dt_interval(F.lit(days))


# Example rules shipped with the library: a regular visitor without a plan,
# a visitor back after a long gap, and a disabled declarative rule.
EXAMPLE_RULES = (
    AudienceRule(
        flag_type="regular_without_plan", priority="medium",
        aggregates=lambda a: {
            "recent_visits": F.count_if((F.col("event_type") == "checkin") & _within(a, 60)),
            "plan_starts": F.count_if(F.col("event_type") == "membership_started"),
            "last_visit": F.max(F.when(F.col("event_type") == "checkin", F.col("event_date")))},
        condition=lambda a: (F.col("recent_visits") >= 8) & (F.col("plan_starts") == 0),
        triggered=lambda a: F.col("last_visit")),
    AudienceRule(
        flag_type="back_after_gap", priority="high",
        events=lambda a: F.col("event_type") == "checkin",
        aggregates=lambda a: {
            "last_visit": F.max("event_date"),
            "gap_days": F.max_by(F.datediff(F.to_date("event_date"), F.to_date("previous_event_date")),
                                 F.struct("event_date", "previous_event_date"))},
        condition=lambda a: (F.col("last_visit") >= _ts(a) - F.expr("INTERVAL 7 DAYS")) & (F.col("gap_days") >= 90),
        triggered=lambda a: F.col("last_visit")),
    AudienceRule(
        flag_type="plan_ended_recently", priority="low", enabled=False,
        events=lambda a: F.col("event_type") == "membership_cancelled",
        aggregates=lambda a: {"last_end": F.max("event_date")},
        condition=lambda a: F.col("last_end") >= _ts(a) - F.expr("INTERVAL 30 DAYS"),
        triggered=lambda a: F.col("last_end")),
)


def custom_rules(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF,
                 rules: Sequence[AudienceRule] = EXAMPLE_RULES) -> DataFrame:
    """Run user-supplied audience rules over visit and plan events."""
    visits, contracts = read_table(spark, base, "visits"), read_table(spark, base, "contracts")
    v = checkins(visits, "customer_id", "checkin_datetime").where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("checkin_datetime").alias("event_date"), F.lit("checkin").alias("event_type"))
    c = contracts.where(F.col("owner_id").isNotNull())
    started = c.where(F.col("start_date").isNotNull()).select(
        F.col("owner_id").alias("customer_id"), midnight(F.col("start_date")).alias("event_date"),
        F.lit("membership_started").alias("event_type"))
    ended = c.where((F.col("status") == "END") & F.col("end_date").isNotNull()).select(
        F.col("owner_id").alias("customer_id"), midnight(F.col("end_date")).alias("event_date"),
        F.lit("membership_cancelled").alias("event_type"))
    return run_custom_rules(v.unionByName(started).unionByName(ended), rules, _as_timestamp(as_of))


# ---------------------------------------------------------------- flag reports

def flag_overlap(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Flags and distinct customers per type, and how many customers hold 1, 2, ... types.

    Rows with ``kind`` 'type' are per flag type; rows with ``kind``
    'holding' count customers by the number of types they hold.
    """
    flags = live_flags(spark, base, _as_timestamp(as_of))
    per_type = flags.groupBy("flag_type").agg(F.count(F.lit(1)).alias("flags"),
                                              F.countDistinct("customer_id").alias("customers"))
    per_customer = flags.groupBy("customer_id").agg(F.countDistinct("flag_type").alias("types"))
    holding = per_customer.groupBy("types").agg(F.count(F.lit(1)).alias("customers"))
    return per_type.select(F.lit("type").alias("kind"), "flag_type", F.lit(None).cast("bigint").alias("types"),
                           "flags", "customers").unionByName(
        holding.select(F.lit("holding").alias("kind"), F.lit(None).cast("string").alias("flag_type"),
                       F.col("types").cast("bigint").alias("types"), F.lit(None).cast("bigint").alias("flags"),
                       "customers"))


def audit_entries(entries: DataFrame, patrons: DataFrame) -> DataFrame:
    """Entrants per experiment group and entry flag, and how many are in a wrong group.

    ``mismatched`` counts entries whose recorded group is not the one that the
    customer's contact gives today, ``contradicting`` those whose flag
    belongs to the other group: first-visit offers to A, second-visit offers to B.
    """
    expected = F.when(F.col("flag_type") == "first_visit_offer", "A").when(F.col("flag_type") == "second_visit_offer", "B")
    today = _groups(patrons).withColumnRenamed("ab_group", "group_today")
    return entries.join(today, "customer_id", "left").groupBy("experiment", "ab_group", "flag_type").agg(
        F.count(F.lit(1)).alias("entrants"), F.count_if(F.col("ab_group") != F.col("group_today")).alias("mismatched"),
        F.count_if(F.col("ab_group") != expected).alias("contradicting"))


def experiment_audit(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF, out: str | None = None) -> DataFrame:
    """Check every stored experiment entry up to ``as_of`` against the customer's group."""
    as_of = _as_timestamp(as_of)
    live_flags(spark, base, as_of, out)
    entries = read_log(spark, out or warehouse(spark, base), "experiment_entries").where(F.col("run_date") <= F.lit(as_of.date()))
    return audit_entries(entries, read_table(spark, base, "patrons"))


def event_outbox(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF, days: int = 7) -> DataFrame:
    """Timeline events of the last ``days`` days for customers with an email, as outbox rows.

    The event name is the event type in title case; the row carries the
    event payload for the marketing profile it is sent to.  Events come from
    the stored timeline, without mailings, which the mailer itself has sent.
    """
    as_of = _as_timestamp(as_of)
    t = stored_timeline(spark, base).where((F.col("event_date") <= _ts(as_of))
                                    & (F.col("event_date") > _ts(as_of) - F.make_dt_interval(F.lit(days))))
    c = _contacts(read_table(spark, base, "patrons")).where(F.col("email").isNotNull())
    j = t.join(c.select("customer_id", "email"), "customer_id")
    name = F.initcap(F.regexp_replace("event_type", "_", " "))
    return j.select("customer_id", "email", name.alias("event_name"), "event_date", "event_source",
                    F.col("event_data").alias("properties"))


def flag_delivery_check(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """For each flag: every message delivered to the customer's address, or a marker row.

    Delivery comes from mail webhooks matched on the lower-cased address;
    ``status`` is 'delivered', 'no_email_sent' (address known, nothing
    delivered) or 'no_address'.
    """
    flags = live_flags(spark, base, _as_timestamp(as_of)).select("customer_id", "flag_type", "triggered_date")
    c = _contacts(read_table(spark, base, "patrons")).select("customer_id", "email")
    mail = read_table(spark, base, "mail_webhooks").where(F.col("raw_event.event") == "delivered").select(
        email_key(F.col("raw_event.email")).alias("email"), F.col("raw_event.sg_message_id").alias("message_id"),
        F.timestamp_seconds("raw_event.timestamp").alias("delivered_at"))
    sent = mail.groupBy("email", "message_id").agg(F.min("delivered_at").alias("delivered_at"))
    j = flags.join(c, "customer_id", "left").join(sent, "email", "left")
    status = F.when(F.col("email").isNull(), "no_address").when(F.col("message_id").isNull(), "no_email_sent") \
        .otherwise("delivered")
    return j.select("customer_id", "flag_type", "triggered_date", "email", "message_id", "delivered_at",
                    status.alias("status"))
