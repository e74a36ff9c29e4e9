"""Keep the tags of web-store accounts in step with the audience flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belay.functions.contacts import email_key, last_ten_digits, strip
from belay.plans.audience import FLAG_TTL_DAYS, tag_of
from belay.plans.identity import inherit_parent_contact
from belay.sources.sinks import store, write_run_partition

CHILD = "-child"  # ends the tags of customers who are reached through a parent


def phone_key(phone: Column) -> Column:
    """The last ten digits, without the '.0' that a float leaves."""
    return last_ten_digits(F.regexp_replace(strip(phone), r"\.0$", ""))


def flag_states(events: DataFrame, as_of: dt.datetime, ttl_days: int = FLAG_TTL_DAYS) -> DataFrame:
    """Per customer and flag type on ``as_of``: whether the flag is live, and whether it was ever synced."""
    now = F.lit(as_of).cast("timestamp")
    recent = F.col("event_time") >= now - F.make_dt_interval(F.lit(ttl_days))
    return events.where(F.col("event_time") <= now).groupBy("customer_id", "flag_type").agg(
        F.bool_or((F.col("event_type") == "flag_set") & recent).alias("live"),
        F.bool_or(F.col("event_type") == "flag_synced").alias("synced"))


def find_accounts(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add store_customer_id to ``contacts``: the smallest account with the email, else with the phone."""
    def smallest(kind: str, key: Column) -> DataFrame:
        return accounts.select(key.alias(kind), "store_customer_id").where(F.col(kind) != "") \
            .groupBy(kind).agg(F.min("store_customer_id").alias(f"by_{kind}"))

    keyed = contacts.withColumns({"email_key": email_key(F.col("email")), "phone_key": phone_key(F.col("phone"))})
    return keyed.join(smallest("email_key", email_key(F.col("email"))), "email_key", "left") \
        .join(smallest("phone_key", phone_key(F.col("phone"))), "phone_key", "left") \
        .withColumn("store_customer_id", F.coalesce("by_email_key", "by_phone_key")) \
        .drop("email_key", "phone_key", "by_email_key", "by_phone_key")


def compare_tags(accounts: DataFrame, events: DataFrame, patrons: DataFrame, relations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per customer and flag type with its tag, account and what is to be done: action, or null if nothing.

    ``accounts`` has store_customer_id, email, phone and tags.  An action is
    ``add`` for a live flag whose account lacks the tag, ``create`` for one
    without an account, and ``remove`` for a tag that was synced but is no
    longer live.  ``contactable`` tells whether there is an email or phone,
    if need be a parent's; the tag then ends in ``-child``.
    """
    contacts = find_accounts(inherit_parent_contact(patrons, relations), accounts)
    tagged = accounts.select("store_customer_id", F.explode("tags").alias("tag")).distinct().withColumn("has", F.lit(True))
    inherited = F.coalesce(F.col("email_inherited") | F.col("phone_inherited"), F.lit(False))
    states = flag_states(events, as_of).join(contacts, "customer_id", "left") \
        .withColumn("tag", F.concat(tag_of(F.col("flag_type")), F.when(inherited, CHILD).otherwise(""))) \
        .join(tagged, ["store_customer_id", "tag"], "left")
    reached = F.coalesce(F.length(strip(F.col("email"))) > 0, F.lit(False)) | F.coalesce(F.length(strip(F.col("phone"))) > 0, F.lit(False))
    found, has = F.col("store_customer_id").isNotNull(), F.col("has").isNotNull()
    action = F.when(F.col("live") & found & ~has, "add").when(F.col("live") & ~found & reached, "create") \
        .when(~F.col("live") & F.col("synced") & has, "remove")
    return states.select("customer_id", "flag_type", "tag", action.alias("action"), "store_customer_id", "live", reached.alias("contactable"))


def sync_tags(accounts: DataFrame, events: DataFrame, patrons: DataFrame, relations: DataFrame, as_of: dt.datetime, root: str) -> DataFrame:
    """The tags to change: customer_id, tag, action, store_customer_id.

    For a sender, ``storefront_tags`` holds every tag to set with a ``-sent`` twin.
    The log ``storefront_syncs`` gets a flag_synced event for each, and
    ``storefront_unreachable`` lists live flags without any contact.  A rerun
    of a day replaces what that day has logged.
    """
    compared = compare_tags(accounts, events, patrons, relations, as_of).checkpoint()
    added = compared.where(F.col("action").isin("add", "create"))
    twins = F.explode(F.array(F.col("tag"), F.concat("tag", F.lit("-sent")))).alias("tag")
    store(added.select("customer_id", "store_customer_id", twins), "storefront_tags", root)
    write_run_partition(added.select("customer_id", F.lit("flag_synced").alias("event_type"), "flag_type",
                                     F.lit(as_of).cast("timestamp").alias("event_time")), root, "storefront_syncs", as_of.date())
    store(compared.where("live and not contactable").select("customer_id", "flag_type"), "storefront_unreachable", root)
    return compared.where("action is not null").select("customer_id", "tag", "action", "store_customer_id")
