"""Who was mailed a discount."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belay.functions.contacts import email_key


def discount_flags(campaigns: DataFrame, patrons: DataFrame, events: DataFrame, as_of: dt.datetime, offer: str = "50%") -> DataFrame:
    """One flag per customer who was mailed ``offer`` in the last three days, unless flagged in the last 30.

    ``events`` is the log of flags set; the latest mail is named.
    """
    now = F.lit(as_of).cast("timestamp")
    mails = campaigns.where(
        F.col("send_time").between(now - F.expr("INTERVAL 3 DAYS"), now) & F.col("offer_amount").contains(offer))
    sent = mails.select("campaign_id", "send_time", "offer_amount", "offer_code", F.explode("recipients").alias("to")) \
        .withColumn("email", email_key(F.col("to.email_address"))).where("email <> ''")
    owners = patrons.groupBy(email_key(F.col("email")).alias("email")).agg(F.min("customer_id").alias("customer_id"))
    latest = sent.join(owners, "email").where("customer_id is not null").groupBy("customer_id").agg(F.min(F.struct(
        (-F.unix_micros("send_time")).alias("age"), "campaign_id", "send_time", "offer_amount", "offer_code")).alias("mail"))
    recent = events.where(
        (F.col("event_type") == "flag_set") & (F.col("flag_type") == "discount_sent")
        & F.col("event_time").between(now - F.expr("INTERVAL 30 DAYS"), now)).select("customer_id")
    return latest.join(recent, "customer_id", "left_anti").select(
        "customer_id", F.lit("discount_sent").alias("flag_type"), now.alias("triggered_date"),
        F.lit("medium").alias("priority"), "mail.campaign_id", F.col("mail.send_time").alias("email_sent_at"),
        "mail.offer_amount", "mail.offer_code")
