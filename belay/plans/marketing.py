"""Mail campaigns, advertising and the audience flags that follow from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from belay import config
from belay.functions.contacts import email_key
from belay.functions.dates import parse_free_date
from belay.plans.audience import CONTRACT_COLUMNS, add_to_timeline, log_flag_events
from belay.plans.discounts import discount_flags
from belay.sources.sinks import store, warehouse
from belay.sources.tables import read_table

# Action types that ads are judged by.
AD_ACTIONS = ("add_to_cart", "purchase", "link_click", "lead")


def discount_sent_flag(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF, offer: str = "50%",
                       out: str | None = None) -> DataFrame:
    """Customers who were sent a mail with the offer in the last three days; their events are logged.

    The latest such mail is named.  Nobody is flagged twice within 30 days.
    """
    flags = discount_flags(read_table(spark, base, "mail_campaigns"), read_table(spark, base, "patrons"),
                           read_table(spark, base, "flag_events"), as_of, offer)
    details = F.to_json(F.struct("campaign_id", "offer_code"))
    log_flag_events(flags.select(*CONTRACT_COLUMNS, details.alias("flag_data")), out or warehouse(spark, base),
                    as_of, "discount_sent")
    return flags


def email_events(campaigns: DataFrame, patrons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One email-sent event per campaign and customer, and the addresses of each campaign that no patron has.

    Recipients are matched by address, the smallest customer_id if several
    patrons share it.  Bounced mails count as sent.
    """
    sent = campaigns.where("send_time is not null").select(
        "campaign_id", F.col("send_time").alias("event_time"), "subject_line", "offer_type", "offer_amount", "offer_code",
        F.explode(F.array_distinct(F.transform("recipients", lambda r: email_key(r["email_address"])))).alias("recipient_email")) \
        .where("recipient_email <> ''")
    owners = patrons.groupBy(email_key(F.col("email")).alias("recipient_email")).agg(F.min("customer_id").alias("customer_id"))
    matched = sent.join(owners, "recipient_email", "left")
    offer = F.coalesce("offer_type", "offer_amount", "offer_code").isNotNull()
    events = matched.where("customer_id is not null").select(
        "campaign_id", "customer_id", F.lit("email_sent").alias("event_type"), "event_time", "recipient_email", "subject_line",
        offer.alias("has_offer"), "offer_type", "offer_amount", "offer_code")
    return events, matched.where("customer_id is null").select("campaign_id", "recipient_email")


def email_events_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Turn mailings into timeline events and add the new ones to the stored timeline.

    How many recipients of each campaign match no patron is stored as
    ``email_recipients_unmatched``.
    """
    root = out or warehouse(spark, base)
    events, unmatched = email_events(read_table(spark, base, "mail_campaigns"), read_table(spark, base, "patrons"))
    details = F.to_json(F.struct("campaign_id", "recipient_email", "subject_line", "has_offer", "offer_type", "offer_amount", "offer_code"))
    add_to_timeline(events.select("customer_id", F.col("event_time").alias("event_date"), "event_type",
                                  F.lit("mail_campaigns").alias("event_source"), details.alias("event_data")),
                    root, "email_sent", F.get_json_object("event_data", "$.campaign_id"))
    store(unmatched.groupBy("campaign_id").agg(F.count("*").alias("recipients")), "email_recipients_unmatched", root)
    return events


EMAIL_EVENTS_BUILD_SQL = r"""
WITH r AS (SELECT DISTINCT campaign_id, lower(regexp_replace(t.r.email_address, '^\s+|\s+$', '', 'g')) AS e
           FROM (SELECT campaign_id, unnest(recipients) AS r FROM mail_campaigns) t),
p AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e, min(customer_id) AS customer_id FROM patrons GROUP BY 1)
SELECT campaign_id, customer_id, 'email_sent' AS event_type, send_time AS event_time, e AS recipient_email, subject_line,
       offer_type IS NOT NULL OR offer_amount IS NOT NULL OR offer_code IS NOT NULL AS has_offer, offer_type, offer_amount, offer_code
FROM r JOIN p USING (e) JOIN mail_campaigns USING (campaign_id) WHERE e <> '' AND send_time IS NOT NULL
"""


DISCOUNT_SENT_FLAG_SQL = r"""
WITH m AS (SELECT campaign_id, send_time, offer_amount, offer_code, unnest(recipients).email_address AS e FROM mail_campaigns
           WHERE send_time BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 3 DAY AND TIMESTAMPTZ '2025-12-31 00:00:00+00'
             AND contains(offer_amount, '50%')),
p AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e, min(customer_id) AS customer_id FROM patrons GROUP BY 1),
j AS (SELECT p.customer_id, m.*, row_number() OVER (PARTITION BY p.customer_id ORDER BY send_time DESC, campaign_id) AS rn
      FROM m JOIN p ON lower(regexp_replace(m.e, '^\s+|\s+$', '', 'g')) = p.e WHERE p.e <> '')
SELECT customer_id, 'discount_sent' AS flag_type, TIMESTAMPTZ '2025-12-31 00:00:00+00' AS triggered_date, 'medium' AS priority,
       campaign_id, send_time AS email_sent_at, offer_amount, offer_code
FROM j WHERE rn = 1 AND customer_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM flag_events f WHERE f.customer_id = j.customer_id AND event_type = 'flag_set' AND flag_type = 'discount_sent'
    AND event_time BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2025-12-31 00:00:00+00')
"""


def flag_activity(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE, days: int = 7,
                  ahead: int = 7) -> DataFrame:
    """Flags set per day and type over the last ``days`` days, beside the parties ``ahead`` days later."""
    day = F.explode(F.sequence(F.date_sub(F.lit(as_of), days - 1), F.lit(as_of)))
    events = read_table(spark, base, "flag_events").where(F.col("event_type") == "flag_set") \
        .groupBy("flag_type", F.to_date("event_time").alias("day")).agg(F.count("*").alias("flags_set"))
    grid = events.where("flag_type is not null").select("flag_type").distinct().select(day.alias("day"), "flag_type")
    parties = read_table(spark, base, "parties").groupBy(
        F.date_sub(parse_free_date(F.col("party_date")), ahead).alias("day")).agg(F.count("*").alias("parties_ahead"))
    return grid.join(events, ["day", "flag_type"], "left").join(parties, "day", "left").select(
        "day", "flag_type", F.coalesce("flags_set", F.lit(0)).alias("flags_set"),
        F.coalesce("parties_ahead", F.lit(0)).alias("parties_ahead"))


def campaign_ranking(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF, days: int = 90,
                     n: int = 5) -> DataFrame:
    """The best and worst ``n`` campaigns of the last ``days`` days by click rate, beside the mean rates.

    Rates are distinct addresses that opened or clicked, per distinct address
    that got the mail; a campaign that reached nobody is not ranked.  A rank
    is null where a campaign is not among the best or the worst.
    """
    now = F.lit(as_of).cast("timestamp")
    mails = read_table(spark, base, "mail_campaigns").where(
        (F.col("status") == "sent") & F.col("send_time").between(now - F.make_dt_interval(F.lit(days)), now))
    people = mails.select("campaign_id", "campaign_title", "send_time", F.explode("recipients").alias("to")) \
        .where("to.status = 'sent'").withColumn("email", email_key(F.col("to.email_address"))).where("email <> ''")

    def did(action: str):
        return F.coalesce(F.exists("to.activity", lambda x: x["action"] == action), F.lit(False))

    person = people.groupBy("campaign_id", "campaign_title", "send_time", "email").agg(
        F.bool_or(did("open")).alias("opened"), F.bool_or(did("click")).alias("clicked"))
    rates = person.groupBy("campaign_id", "campaign_title", "send_time").agg(
        F.count("*").alias("delivered"), (F.lit(100.0) * F.count_if("opened") / F.count("*")).alias("open_rate"),
        (F.lit(100.0) * F.count_if("clicked") / F.count("*")).alias("click_rate"))
    rates = rates.checkpoint()
    means = rates.agg(F.avg("open_rate").alias("mean_open_rate"), F.avg("click_rate").alias("mean_click_rate"))
    best = rates.orderBy(F.col("click_rate").desc(), "campaign_id").limit(n)
    worst = rates.orderBy("click_rate", F.col("campaign_id").desc()).limit(n)
    # The windows see no more than n rows each.
    best = best.select("campaign_id", F.row_number().over(Window.orderBy(F.col("click_rate").desc(), "campaign_id")).alias("best_rank"))
    worst = worst.select("campaign_id", F.row_number().over(Window.orderBy("click_rate", F.col("campaign_id").desc())).alias("worst_rank"))
    ranks = best.join(worst, "campaign_id", "full_outer")
    return rates.join(ranks, "campaign_id").join(F.broadcast(means)) \
        .select(*rates.columns, "best_rank", "worst_rank", "mean_open_rate", "mean_click_rate")


def ad_cost_per_action(spark: SparkSession, base: str, days: int = 90) -> DataFrame:
    """Spend per cart addition, purchase, link click and lead over the last ``days`` days with ads.

    An ad reports one deed under several names, such as ``purchase`` and
    ``omni_purchase``; only the plain name counts.
    """
    ads = read_table(spark, base, "ad_insights").dropDuplicates(["ad_id", "date"])
    last = [r[0] for r in ads.select("date").where("date is not null").distinct()
            .orderBy(F.col("date").desc()).limit(days).collect()]
    recent = ads.where(F.col("date") >= F.lit(min(last))) if last else ads.limit(0)

    def count(name: str):
        own = F.filter("actions", lambda x: x["action_type"] == name)
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda total, x: total + F.coalesce(x["value"], F.lit(0)))

    totals = recent.agg(F.sum("spend").alias("spend"),
                        *[F.coalesce(F.sum(count(n)), F.lit(0)).alias(n) for n in AD_ACTIONS])
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("action"), F.col(n).alias("actions")) for n in AD_ACTIONS]))
    return totals.select("spend", each.alias("a")).select(
        "a.action", "a.actions", "spend",
        F.when(F.col("a.actions") > 0, F.col("spend").cast("double") / F.col("a.actions")).alias("cost_per_action"))


# Counters of an ad's daily report, and the text that the types of their actions contain.
AD_COUNTERS = {
    "link_clicks": "link_click", "post_engagements": "post_engagement", "page_engagements": "page_engagement", "post_actions": "post",
    "leads": "lead", "purchases": "purchase", "add_to_carts": "add_to_cart", "registrations": "complete_registration",
}


def ad_insights_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One row per ad report with cost ratios and action counters, stored as ``ad_days``.

    An action counts for every text that its type contains.  Ratios are 0 where nothing was shown or clicked.
    """
    def ratio(top, bottom: str):
        return F.when(F.col(bottom) > 0, top.cast("double") / F.col(bottom)).otherwise(F.lit(0.0))

    def counter(word: str):
        counted = F.filter("actions", lambda a: a["action_type"].contains(word) & a["value"].isNotNull())
        return F.coalesce(F.aggregate(counted, F.lit(0).cast("bigint"), lambda n, a: n + a["value"]), F.lit(0).cast("bigint"))

    shown = read_table(spark, base, "ad_insights").fillna(0, ["impressions", "clicks"])
    rows = shown.select(
        "date", "ad_id", "campaign_id", "impressions", "clicks", "spend", ratio(100 * F.col("clicks"), "impressions").alias("ctr"),
        ratio(1000 * F.col("spend"), "impressions").alias("cpm"), ratio(F.col("spend"), "clicks").alias("cpc"),
        *[counter(word).alias(name) for name, word in AD_COUNTERS.items()])
    return store(rows, "ad_days", out or warehouse(spark, base))


AD_INSIGHTS_INGEST_SQL = """
SELECT date, ad_id, campaign_id, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks, spend,
       CASE WHEN impressions > 0 THEN 100.0::DOUBLE * coalesce(clicks, 0) / impressions ELSE 0 END AS ctr,
       CASE WHEN impressions > 0 THEN 1000 * spend::DOUBLE / impressions ELSE 0 END AS cpm,
       CASE WHEN clicks > 0 THEN spend::DOUBLE / clicks ELSE 0 END AS cpc, """ + ", ".join(
    f"coalesce(list_sum([a.value FOR a IN actions IF contains(a.action_type, '{word}') AND a.value IS NOT NULL]), 0)::BIGINT AS {name}"
    for name, word in AD_COUNTERS.items()) + " FROM ad_insights"


def campaign_results(campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deliveries, opens and clicks per sent campaign, and its clicks per link.

    People are addresses in any case; whoever is listed twice counts once, as
    delivered if any entry says so.  Equal activity counts once.
    """
    sent = campaigns.where("send_time is not null")
    listed = sent.select("campaign_id", F.explode("recipients").alias("to")).select(
        "campaign_id", email_key(F.col("to.email_address")).alias("person"), "to.status", "to.activity").where("person <> ''")
    status = F.when(F.bool_or(F.col("status") == "sent"), "sent").when(F.bool_or(F.col("status") == "soft"), "soft") \
        .when(F.bool_or(F.col("status") == "hard"), "hard")
    people = listed.groupBy("campaign_id", "person").agg(status.alias("status")).groupBy("campaign_id").agg(
        F.count("*").alias("emails_sent"), F.count_if(F.col("status") == "hard").alias("bounces_hard"),
        F.count_if(F.col("status") == "soft").alias("bounces_soft"))
    done = listed.select("campaign_id", "person", F.explode("activity").alias("done")).select("campaign_id", "person", "done.*").distinct()
    opened, clicked = (F.count_if(F.col("action") == a) for a in ("open", "click"))
    active = done.groupBy("campaign_id", "person").agg(opened.alias("opens"), clicked.alias("clicks")).groupBy("campaign_id").agg(
        F.sum("opens").alias("opens_total"), F.count_if(F.col("opens") > 0).alias("unique_opens"),
        F.sum("clicks").alias("clicks_total"), F.count_if(F.col("clicks") > 0).alias("unique_clicks"))
    links = done.where("action = 'click' and url is not null").groupBy("campaign_id", "url", "person").agg(F.count("*").alias("clicks")) \
        .groupBy("campaign_id", "url").agg(F.sum("clicks").alias("total_clicks"), F.count("*").alias("unique_clicks"))
    per_campaign = links.groupBy("campaign_id").agg(F.array_sort(F.collect_list(F.struct("url", "total_clicks", "unique_clicks"))).alias("links"))
    counts = ["emails_sent", "bounces_hard", "bounces_soft", "opens_total", "unique_opens", "clicks_total", "unique_clicks"]
    table = sent.join(people, "campaign_id", "left").join(active, "campaign_id", "left").join(per_campaign, "campaign_id", "left") \
        .fillna(0, counts).withColumn("delivered", F.col("emails_sent") - F.col("bounces_hard") - F.col("bounces_soft"))

    def rate(c: str):
        return F.when(F.col("delivered") != 0, F.col(c) / F.col("delivered"))

    return table.select(
        "campaign_id", "campaign_title", "subject_line", "send_time", "emails_sent", "delivered", "bounces_hard", "bounces_soft",
        "opens_total", "unique_opens", rate("unique_opens").alias("open_rate"), "clicks_total", "unique_clicks",
        rate("unique_clicks").alias("click_rate"),
        F.coalesce("links", F.array().cast("array<struct<url: string, total_clicks: bigint, unique_clicks: bigint>>")).alias("links")), links


def campaigns_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The campaign table, stored as ``campaigns`` beside ``campaign_links``."""
    root = out or warehouse(spark, base)
    table, links = campaign_results(read_table(spark, base, "mail_campaigns"))
    store(links, "campaign_links", root)
    return store(table, "campaigns", root)


CAMPAIGNS_INGEST_SQL = r"""
WITH c AS (SELECT * FROM mail_campaigns WHERE send_time IS NOT NULL),
l AS (SELECT campaign_id, lower(regexp_replace(r.email_address, '^\s+|\s+$', '', 'g')) AS person, r.status AS status, r.activity AS activity
      FROM (SELECT campaign_id, unnest(recipients) AS r FROM c)),
p AS (SELECT campaign_id, person, CASE WHEN bool_or(status = 'sent') THEN 'sent' WHEN bool_or(status = 'soft') THEN 'soft' WHEN bool_or(status = 'hard') THEN 'hard' END AS status
      FROM l WHERE person <> '' GROUP BY ALL),
ps AS (SELECT campaign_id, count(*) AS n, count(*) FILTER (WHERE status = 'hard') AS hard, count(*) FILTER (WHERE status = 'soft') AS soft FROM p GROUP BY ALL),
a AS (SELECT DISTINCT campaign_id, person, x.action AS action, x.timestamp AS t, x.url AS url
      FROM (SELECT campaign_id, person, unnest(activity) AS x FROM l WHERE person <> '')),
s AS (SELECT campaign_id, count(*) FILTER (WHERE action = 'open') AS o, count(DISTINCT person) FILTER (WHERE action = 'open') AS uo,
             count(*) FILTER (WHERE action = 'click') AS k, count(DISTINCT person) FILTER (WHERE action = 'click') AS uk FROM a GROUP BY ALL),
u AS (SELECT campaign_id, url, count(*) AS total_clicks, count(DISTINCT person) AS unique_clicks FROM a WHERE action = 'click' AND url IS NOT NULL GROUP BY ALL),
ul AS (SELECT campaign_id, list({'url': url, 'total_clicks': total_clicks, 'unique_clicks': unique_clicks} ORDER BY url) AS links FROM u GROUP BY ALL)
SELECT campaign_id, campaign_title, subject_line, send_time, coalesce(n, 0) AS emails_sent, coalesce(n - hard - soft, 0) AS delivered,
       coalesce(hard, 0) AS bounces_hard, coalesce(soft, 0) AS bounces_soft, coalesce(o, 0) AS opens_total, coalesce(uo, 0) AS unique_opens,
       coalesce(uo, 0)::DOUBLE / nullif(n - hard - soft, 0) AS open_rate, coalesce(k, 0) AS clicks_total, coalesce(uk, 0) AS unique_clicks,
       coalesce(uk, 0)::DOUBLE / nullif(n - hard - soft, 0) AS click_rate, coalesce(links, []) AS links
FROM c LEFT JOIN ps USING (campaign_id) LEFT JOIN s USING (campaign_id) LEFT JOIN ul USING (campaign_id)
"""
