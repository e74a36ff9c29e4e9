"""How the two groups of the visit-offer experiment fared."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belay import config
from belay.functions.contacts import email_key
from belay.plans.common import checkins
from belay.plans.memberships import roster
from belay.sources.tables import read_table


def experiment_results(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Per offer group: customers who entered, and how many were synced, mailed, came back and joined.

    A customer enters with the earliest offer flag; on ties group A counts.
    Every stage is one aggregate per customer or address, so no join holds
    single visits or mailings.  Records after ``as_of`` do not count.
    """
    until = F.lit(as_of).cast("timestamp")
    log = read_table(spark, base, "flag_events").where(
        F.col("flag_type").isin("first_visit_offer", "second_visit_offer") & (F.col("event_time") <= until))
    entries = log.where((F.col("event_type") == "flag_set") & F.col("customer_id").isNotNull()).groupBy("customer_id") \
        .agg(F.min(F.struct("event_time", "flag_type")).alias("e")).select(
            "customer_id", F.col("e.event_time").alias("entered"), F.col("e.flag_type").alias("flag_type"))
    synced = log.where(F.col("event_type") == "flag_synced").groupBy("customer_id", "flag_type") \
        .agg(F.max("event_time").alias("synced_at"))
    mails = read_table(spark, base, "mail_campaigns").where(F.col("send_time") <= until) \
        .select("send_time", F.explode("recipients.email_address").alias("email")) \
        .groupBy(email_key(F.col("email")).alias("email")).agg(F.max("send_time").alias("mailed_at")).where("email <> ''")
    mailed = read_table(spark, base, "patrons").select("customer_id", email_key(F.col("email")).alias("email")) \
        .join(mails, "email").groupBy("customer_id").agg(F.max("mailed_at").alias("mailed_at"))
    visits = checkins(read_table(spark, base, "visits"), "customer_id", "checkin_datetime") \
        .where(F.col("checkin_datetime") <= until).groupBy("customer_id").agg(F.max("checkin_datetime").alias("visited_at"))
    starts = roster(read_table(spark, base, "contracts")).select("customer_id", "start_date") \
        .where(F.col("start_date") <= F.to_date(until))
    joined = entries.join(starts, "customer_id").where(F.col("start_date") > F.to_date("entered")) \
        .groupBy("customer_id").agg(F.min("start_date").alias("joined_on"))
    all_ = entries.join(synced, ["customer_id", "flag_type"], "left")
    for stage in (mailed, visits, joined):
        all_ = all_.join(stage, "customer_id", "left")
    group = F.when(F.col("flag_type") == "first_visit_offer", "A").otherwise("B").alias("group")
    out = all_.groupBy(group).agg(
        F.count(F.lit(1)).alias("entrants"), F.count_if(F.col("synced_at") >= F.col("entered")).alias("synced"),
        F.count_if(F.col("mailed_at") > F.col("entered")).alias("mailed"),
        F.count_if(F.col("visited_at") > F.col("entered")).alias("returned"), F.count("joined_on").alias("joined"),
        F.median(F.datediff("joined_on", F.to_date("entered"))).alias("median_days_to_join"))
    return out.select("group", "entrants", "synced", "mailed", "returned", "joined",
                      (F.col("returned") / F.col("entrants")).alias("return_rate"),
                      (F.col("joined") / F.col("entrants")).alias("join_rate"), "median_days_to_join")


EXPERIMENT_RESULTS_SQL = r"""
WITH l AS (SELECT * FROM flag_events WHERE event_time <= TIMESTAMPTZ '2025-12-31 00:00:00+00'),
e AS (SELECT DISTINCT ON (customer_id) customer_id, event_time AS t, flag_type AS f FROM l
      WHERE event_type = 'flag_set' AND flag_type IN ('first_visit_offer', 'second_visit_offer') AND customer_id IS NOT NULL
      ORDER BY customer_id, event_time, flag_type),
v AS (SELECT DISTINCT ON (checkin_id) customer_id, checkin_datetime AS t FROM visits
      ORDER BY checkin_id, ingested_at DESC, customer_id DESC NULLS LAST, checkin_datetime DESC NULLS LAST),
m AS (SELECT send_time, lower(regexp_replace(r.email_address, '^\s+|\s+$', '', 'g')) AS email
      FROM (SELECT send_time, unnest(recipients) AS r FROM mail_campaigns WHERE send_time <= TIMESTAMPTZ '2025-12-31 00:00:00+00')),
p AS (SELECT customer_id, send_time FROM patrons JOIN m ON lower(regexp_replace(patrons.email, '^\s+|\s+$', '', 'g')) = m.email WHERE m.email <> ''),
c AS (SELECT start_date, unnest(all_customers).customer_id AS customer_id FROM contracts WHERE start_date <= DATE '2025-12-31'),
s AS (SELECT CASE WHEN f = 'first_visit_offer' THEN 'A' ELSE 'B' END AS g,
             EXISTS (SELECT 1 FROM l WHERE l.customer_id = e.customer_id AND event_type = 'flag_synced' AND flag_type = e.f AND event_time >= e.t) AS synced,
             EXISTS (SELECT 1 FROM p WHERE p.customer_id = e.customer_id AND send_time > e.t) AS mailed,
             EXISTS (SELECT 1 FROM v WHERE v.customer_id = e.customer_id AND v.t > e.t AND v.t <= TIMESTAMPTZ '2025-12-31 00:00:00+00') AS returned,
             (SELECT min(start_date) FROM c WHERE c.customer_id = e.customer_id AND start_date > e.t::DATE) - e.t::DATE AS days
      FROM e)
SELECT g AS "group", count(*) AS entrants, count(*) FILTER (WHERE synced) AS synced, count(*) FILTER (WHERE mailed) AS mailed,
       count(*) FILTER (WHERE returned) AS returned, count(days) AS joined, count(*) FILTER (WHERE returned) / count(*) AS return_rate,
       count(days) / count(*) AS join_rate, median(days)::DOUBLE AS median_days_to_join
FROM s GROUP BY g
"""
