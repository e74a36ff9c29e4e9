"""Birthday parties: bookings, replies, waivers, reminders and party flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from belay import config
from belay.functions.contacts import email_key, phone_digits, phone_norm, strip
from belay.functions.dates import midnight, parse_free_date
from belay.operators.dedupe import latest_per_key
from belay.sources.parts import read_parts, write_parts
from belay.sources.sinks import store, warehouse
from belay.sources.tables import read_table


def parsed_parties(parties: DataFrame) -> DataFrame:
    return parties.withColumn("party_day", parse_free_date(F.col("party_date")))


def latest_replies(rsvps: DataFrame) -> DataFrame:
    """The latest answer per RSVP id, with attending normalized."""
    r = latest_per_key(rsvps, ["rsvp_id"], ["responded_at"])
    return r.withColumn("answer", F.lower(strip(F.col("attending"))))


def party_table(parties: DataFrame, rsvps: DataFrame) -> DataFrame:
    p = parsed_parties(parties)
    r = latest_replies(rsvps)
    yes = F.col("answer") == "yes"
    counts = r.groupBy("party_id").agg(
        F.count_if(yes).alias("total_yes"), F.count_if(F.col("answer") == "no").alias("total_no"),
        F.count_if(F.col("answer") == "maybe").alias("total_maybe"),
        F.sum(F.when(yes, F.coalesce("num_adults", F.lit(0)) + F.coalesce("num_kids", F.lit(0)))).alias("total_guests"))
    j = p.join(counts, "party_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return j.select("party_id", "host_email", "child_name", "party_day", z("total_yes"), z("total_no"),
                    z("total_maybe"), z("total_guests"))


def parties_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parties with parsed dates and reply counts; unparsed dates are written for review."""
    parties = read_table(spark, base, "parties")
    store(parsed_parties(parties).where(F.col("party_day").isNull()).select("party_id", "party_date"),
          "party_dates_unparsed", out)
    return party_table(parties, read_table(spark, base, "party_rsvps"))


_PARTY_DAY = r"""coalesce(
  TRY_CAST(try_strptime(d, '%Y-%m-%d') AS DATE), TRY_CAST(try_strptime(d, '%B %-d, %Y') AS DATE),
  TRY_CAST(try_strptime(d, '%b %-d, %Y') AS DATE), TRY_CAST(try_strptime(d, '%-m/%-d/%Y') AS DATE))"""

_P = r"""p0 AS (SELECT *, trim(regexp_replace(regexp_replace(party_date, '^\s*(Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday),\s*', ''), '\s+at\s+.*$', '')) AS d FROM parties),
p AS (SELECT *, """ + _PARTY_DAY + r""" AS party_day FROM p0),
r AS (SELECT *, lower(regexp_replace(attending, '^\s+|\s+$', '', 'g')) AS answer FROM
       (SELECT *, row_number() OVER (PARTITION BY rsvp_id ORDER BY responded_at DESC, party_id DESC, guest_name DESC, attending DESC NULLS LAST, num_adults DESC NULLS LAST, num_kids DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST) AS rn FROM party_rsvps) WHERE rn = 1)"""

PARTIES_INGEST_SQL = "WITH " + _P + """,
c AS (SELECT party_id, count(*) FILTER (WHERE answer = 'yes') AS y, count(*) FILTER (WHERE answer = 'no') AS n,
             count(*) FILTER (WHERE answer = 'maybe') AS m,
             sum(CASE WHEN answer = 'yes' THEN coalesce(num_adults, 0) + coalesce(num_kids, 0) END) AS g FROM r GROUP BY 1)
SELECT p.party_id, p.host_email, p.child_name, p.party_day, coalesce(c.y, 0)::BIGINT AS total_yes, coalesce(c.n, 0)::BIGINT AS total_no,
       coalesce(c.m, 0)::BIGINT AS total_maybe, coalesce(c.g, 0)::BIGINT AS total_guests
FROM p LEFT JOIN c USING (party_id)
"""


def waiver_status(rsvps: DataFrame, patrons: DataFrame) -> DataFrame:
    """Yes replies with a waiver status: true, false or null (unknown) by email."""
    r = latest_replies(rsvps).where(F.col("answer") == "yes").withColumn("_e", email_key(F.col("email")))
    w = patrons.select(email_key(F.col("email")).alias("_e"), "active_waiver_exists") \
        .where(F.length("_e") > 0).groupBy("_e").agg(F.bool_or("active_waiver_exists").alias("waiver"))
    return r.join(w, "_e", "left")


def waiver_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per party: yes replies, signed and unknown waivers, and people needed."""
    r = waiver_status(read_table(spark, base, "party_rsvps"), read_table(spark, base, "patrons"))
    need = F.greatest(F.coalesce("num_adults", F.lit(0)) + F.coalesce("num_kids", F.lit(0)), F.lit(1))
    return r.groupBy("party_id").agg(
        F.count(F.lit(1)).alias("yes_replies"), F.count_if(F.col("waiver") == True).alias("signed"),
        F.count_if(F.col("waiver").isNull()).alias("unknown"), F.sum(need).cast("bigint").alias("needed"))


WAIVER_COVERAGE_SQL = "WITH " + _P + r""",
w AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e, bool_or(active_waiver_exists) AS ok FROM patrons GROUP BY 1),
y AS (SELECT r.*, w.ok FROM r LEFT JOIN w ON w.e = lower(regexp_replace(r.email, '^\s+|\s+$', '', 'g')) AND length(w.e) > 0 WHERE answer = 'yes')
SELECT party_id, count(*) AS yes_replies, count(*) FILTER (WHERE ok) AS signed, count(*) FILTER (WHERE ok IS NULL) AS unknown,
       sum(greatest(coalesce(num_adults, 0) + coalesce(num_kids, 0), 1))::BIGINT AS needed
FROM y GROUP BY party_id
"""


REMINDER_KEY = ["party_id", "channel", "recipient"]
REMINDER_LOG = [*REMINDER_KEY, "sent_on", "days_until", "rsvp_id"]


def sent_reminders(spark: SparkSession, root: str, log: str = "sent_reminders") -> DataFrame | None:
    """The send log: one row per party, channel and recipient."""
    sent = read_parts(spark, root, log)
    return None if sent is None else sent.select(*REMINDER_LOG)


def log_reminders(due: DataFrame, root: str, log: str = "sent_reminders") -> DataFrame:
    """Log those of ``due`` that nobody was sent yet, and return them.

    The log holds a party, channel and recipient once, so a rerun sends nothing
    twice.  New rows are added by month; earlier ones are not written again.
    """
    spark = due.sparkSession
    first = due.groupBy(*REMINDER_KEY).agg(F.min(F.struct("sent_on", "rsvp_id", "days_until")).alias("first")).select(*REMINDER_KEY, "first.*")
    sent = sent_reminders(spark, root, log)
    new = (first if sent is None else first.join(sent, REMINDER_KEY, "left_anti")).select(*REMINDER_LOG).checkpoint()
    write_parts(new, root, log, F.date_format("sent_on", "yyyy-MM"), replaced=[])
    return new


def reminder_history(sent: DataFrame) -> DataFrame:
    """Per party: how many reminders went out, the last day and to whom."""
    return sent.groupBy("party_id").agg(F.count("*").alias("reminders"), F.max("sent_on").alias("last_sent_on"),
                                        F.array_sort(F.collect_set("recipient")).alias("recipients"))


def reminders_of_period(parties: DataFrame, rsvps: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """What daily runs from ``first_day`` to ``last_day`` would send, all days at once.

    A run sees the replies given before its day, the latest per rsvp_id.
    Every reply meets the few days before its party only, so no day is
    evaluated over all replies.
    """
    p = parsed_parties(parties).where("party_day is not null").select("party_id", "party_day")
    runs = F.sequence(F.greatest(F.date_sub("party_day", 7), F.lit(first_day)), F.least(F.date_sub("party_day", 1), F.lit(last_day)))
    near = p.where((F.date_sub("party_day", 7) <= F.lit(last_day)) & (F.date_sub("party_day", 1) >= F.lit(first_day)))
    days = rsvps.join(near, "party_id").select("rsvp_id", F.explode(runs).alias("sent_on")).distinct()
    seen = rsvps.join(days, "rsvp_id").where(F.col("responded_at") < midnight(F.col("sent_on")))
    latest = latest_per_key(seen, ["rsvp_id", "sent_on"], ["responded_at"]).where(F.lower(strip(F.col("attending"))) == "yes")
    left = latest.join(p, "party_id").withColumn("days_until", F.datediff("party_day", "sent_on"))
    to = F.array(F.struct(F.lit("email").alias("channel"), F.when(F.col("days_until") == 7, email_key(F.col("email"))).alias("recipient")),
                 F.struct(F.lit("sms").alias("channel"), phone_norm(F.col("phone")).alias("recipient")))
    return left.where(F.col("days_until").between(1, 7)).select("party_id", "sent_on", "days_until", "rsvp_id", F.explode(to).alias("to")) \
        .select("party_id", "to.*", "sent_on", "days_until", "rsvp_id").where("recipient <> ''")


def party_reminder_log(spark: SparkSession, base: str, first_day: dt.date = config.YEAR_START,
                       last_day: dt.date = config.YEAR_END, out: str | None = None) -> DataFrame:
    """Run the reminders of every day of a period, each sent once, and return the log.

    Such a replay keeps a log of its own and leaves that of real
    sends alone.  What each party was sent is stored as ``reminder_history``.
    """
    root = out or warehouse(spark, base)
    due = reminders_of_period(read_table(spark, base, "parties"), read_table(spark, base, "party_rsvps"), first_day, last_day)
    log_reminders(due, root, "replayed_reminders")
    sent = sent_reminders(spark, root, "replayed_reminders")
    store(reminder_history(sent), "reminder_history", root)
    return sent.where(F.col("sent_on").between(F.lit(first_day), F.lit(last_day)))


PARTY_REMINDER_LOG_SQL = "WITH " + _P + r""",
d AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS sent_on),
v AS (SELECT * FROM (SELECT party_rsvps.*, sent_on, row_number() OVER (PARTITION BY rsvp_id, sent_on ORDER BY responded_at DESC, party_id DESC, guest_name DESC, attending DESC NULLS LAST, num_adults DESC NULLS LAST, num_kids DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST) AS rn
                     FROM party_rsvps JOIN d ON responded_at < sent_on::TIMESTAMP AT TIME ZONE 'UTC') WHERE rn = 1),
y AS (SELECT v.party_id, sent_on, rsvp_id, (party_day - sent_on)::INTEGER AS days_until, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e,
             regexp_replace(regexp_replace(phone, '\.0$', ''), '[^0-9]', '', 'g') AS ph
      FROM v JOIN p ON p.party_id = v.party_id WHERE lower(regexp_replace(attending, '^\s+|\s+$', '', 'g')) = 'yes' AND party_day - sent_on BETWEEN 1 AND 7),
s AS (SELECT party_id, 'email' AS channel, e AS recipient, sent_on, days_until, rsvp_id FROM y WHERE days_until = 7 AND e <> ''
      UNION ALL SELECT party_id, 'sms', CASE WHEN length(ph) = 10 THEN '+1' || ph ELSE '+' || ph END, sent_on, days_until, rsvp_id
      FROM y WHERE length(ph) = 10 OR (length(ph) = 11 AND ph[1] = '1'))
SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY party_id, channel, recipient ORDER BY sent_on, rsvp_id) = 1
"""


def reminder_recipient(channel: Column, email: Column, phone: Column) -> Column:
    d = phone_digits(phone)
    return F.when(channel == "email", email_key(email)) \
        .otherwise(F.when(F.length(d) == 10, F.concat(F.lit("+1"), d)).otherwise(d))


def reminders_due(parties: DataFrame, rsvps: DataFrame, sent: DataFrame | None, as_of: dt.date) -> DataFrame:
    """Email reminders 7 days out and text reminders 1 to 7 days out for yes replies.

    Reminders already logged as sent for the same party, channel and
    recipient are skipped (anti-join against the send log).
    """
    p = parsed_parties(parties).where(F.col("party_day").isNotNull()).select(
        "party_id", "party_day", "child_name", "party_time")
    r = latest_replies(rsvps).where(F.col("answer") == "yes")
    j = r.join(p, "party_id").withColumn("days_until", F.datediff("party_day", F.lit(as_of)))
    email_ok = (F.col("days_until") == 7) & (F.length(strip(F.col("email"))) > 0)
    text_ok = F.col("days_until").between(1, 7) & (F.length(strip(F.col("phone"))) > 0)
    due = j.select("*", F.explode(F.array(
        F.when(email_ok, F.lit("email")), F.when(text_ok, F.lit("sms")))).alias("channel")) \
        .where(F.col("channel").isNotNull())
    due = due.withColumn("recipient", reminder_recipient(F.col("channel"), F.col("email"), F.col("phone")))
    return due if sent is None else due.join(sent, REMINDER_KEY, "left_anti")


def due_reminders(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE,
                  out: str | None = None) -> DataFrame:
    """Party reminders due today by email and text, without what was sent on an earlier day."""
    sent = sent_reminders(spark, out or warehouse(spark, base))
    sent = None if sent is None else sent.where(F.col("sent_on") < F.lit(as_of))
    due = reminders_due(read_table(spark, base, "parties"), read_table(spark, base, "party_rsvps"), sent, as_of)
    return due.select("rsvp_id", "party_id", "channel", "recipient", F.col("days_until").cast("int"))


DUE_REMINDERS_SQL = "WITH " + _P + r""",
j AS (SELECT r.*, (p.party_day - DATE '2025-12-31')::INTEGER AS days FROM r JOIN p USING (party_id) WHERE p.party_day IS NOT NULL AND answer = 'yes'),
e AS (SELECT rsvp_id, party_id, 'email' AS channel, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS recipient, days AS days_until
      FROM j WHERE days = 7 AND length(regexp_replace(email, '^\s+|\s+$', '', 'g')) > 0),
s AS (SELECT rsvp_id, party_id, 'sms', CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10 THEN '+1' || regexp_replace(phone, '[^0-9]', '', 'g')
                                          ELSE regexp_replace(phone, '[^0-9]', '', 'g') END, days
      FROM j WHERE days BETWEEN 1 AND 7 AND length(regexp_replace(phone, '^\s+|\s+$', '', 'g')) > 0)
SELECT * FROM e UNION ALL SELECT * FROM s
"""


def render_reminders(due: DataFrame) -> DataFrame:
    """One message per due reminder: greeting by first name (else 'there'), day wording, date."""
    first = F.substring_index(strip(F.col("guest_name")), " ", 1)
    name = F.when(F.length(first) > 0, first).otherwise(F.lit("there"))
    when = (F.when(F.col("days_until") == 0, F.lit("TODAY")).when(F.col("days_until") == 1, F.lit("TOMORROW"))
            .otherwise(F.format_string("in %d days", F.col("days_until"))))
    day = F.date_format("party_day", "EEEE, MMMM d")
    at = F.when(F.col("party_time").isNotNull(), F.concat(F.lit(" at "), F.col("party_time"))).otherwise(F.lit(""))
    body = F.format_string("Hi %s! %s's birthday party is %s (%s%s). Please sign your waiver before you arrive.",
                           name, F.col("child_name"), when, day, at)
    subject = F.format_string("Reminder: %s's party is %s", F.col("child_name"), when)
    return due.select("rsvp_id", "party_id", "channel", "recipient", "days_until",
                      F.when(F.col("channel") == "email", subject).alias("subject"), body.alias("body"))


def reminder_outbox(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE, out: str | None = None) -> DataFrame:
    """Render the due reminders into message texts and log them as sent.

    A second run gives no message.
    """
    root = out or warehouse(spark, base)
    due = reminders_due(read_table(spark, base, "parties"), read_table(spark, base, "party_rsvps"), None, as_of) \
        .withColumn("sent_on", F.lit(as_of))
    new = log_reminders(due.where("recipient <> ''"), root)
    return render_reminders(due.join(new.select(*REMINDER_KEY, "rsvp_id"), [*REMINDER_KEY, "rsvp_id"], "left_semi"))


def _host_matches(parties: DataFrame, patrons: DataFrame, day: Column) -> DataFrame:
    p = parsed_parties(parties).where(F.col("party_day") == day) \
        .withColumn("_e", email_key(F.col("host_email"))).where(F.length("_e") > 0)
    pt = patrons.select("customer_id", email_key(F.col("email")).alias("_e")).where(F.length("_e") > 0)
    return p.join(pt, "_e")


def _flag(df: DataFrame, kind: str, priority: str, as_of: dt.date, *extra: str) -> DataFrame:
    return df.select("customer_id", F.lit(kind).alias("flag_type"), midnight(F.lit(as_of)).alias("triggered_date"),
                     F.lit(priority).alias("priority"), "party_id", *extra).distinct()


def party_host_flag(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE) -> DataFrame:
    """Patrons hosting a party in exactly seven days."""
    j = _host_matches(read_table(spark, base, "parties"), read_table(spark, base, "patrons"),
                      F.date_add(F.lit(as_of), 7))
    return _flag(j, "party_host_7d", "high", as_of)


_HOST = r"""pt AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM patrons),
h AS (SELECT DISTINCT pt.customer_id, p.party_id, p.party_day FROM p JOIN pt ON pt.e = lower(regexp_replace(p.host_email, '^\s+|\s+$', '', 'g')) AND length(pt.e) > 0)"""

PARTY_HOST_FLAG_SQL = "WITH " + _P + "," + _HOST + """
SELECT customer_id, 'party_host_7d' AS flag_type, TIMESTAMPTZ '2025-12-31 00:00:00+00' AS triggered_date, 'high' AS priority, party_id
FROM h WHERE party_day = DATE '2025-12-31' + 7
"""


def party_attendee_flag(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE) -> DataFrame:
    """Patrons who replied yes to a party in exactly seven days."""
    p = parsed_parties(read_table(spark, base, "parties")).where(F.col("party_day") == F.date_add(F.lit(as_of), 7)) \
        .select("party_id")
    r = latest_replies(read_table(spark, base, "party_rsvps")).where(F.col("answer") == "yes") \
        .select("party_id", email_key(F.col("email")).alias("_e")).where(F.length("_e") > 0)
    pt = read_table(spark, base, "patrons").select("customer_id", email_key(F.col("email")).alias("_e"))
    j = r.join(p, "party_id").join(pt, "_e")
    return _flag(j, "party_attendee_7d", "medium", as_of)


PARTY_ATTENDEE_FLAG_SQL = "WITH " + _P + "," + _HOST + """
SELECT DISTINCT pt.customer_id, 'party_attendee_7d' AS flag_type, TIMESTAMPTZ '2025-12-31 00:00:00+00' AS triggered_date, 'medium' AS priority, r.party_id
FROM r JOIN p USING (party_id) JOIN pt ON pt.e = lower(regexp_replace(r.email, '^\\s+|\\s+$', '', 'g')) AND length(pt.e) > 0
WHERE r.answer = 'yes' AND p.party_day = DATE '2025-12-31' + 7
"""


def party_headcount_flag(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE) -> DataFrame:
    """Hosts asked for a headcount six days before their party, with the yes count."""
    j = _host_matches(read_table(spark, base, "parties"), read_table(spark, base, "patrons"),
                      F.date_add(F.lit(as_of), 6))
    yes = latest_replies(read_table(spark, base, "party_rsvps")).groupBy("party_id").agg(
        F.count_if(F.col("answer") == "yes").alias("yes_count"))
    j = j.join(yes, "party_id", "left").withColumn("yes_count", F.coalesce("yes_count", F.lit(0)).cast("bigint"))
    return _flag(j, "party_headcount_6d", "high", as_of, "yes_count")


PARTY_HEADCOUNT_FLAG_SQL = "WITH " + _P + "," + _HOST + """,
y AS (SELECT party_id, count(*) FILTER (WHERE answer = 'yes') AS n FROM r GROUP BY 1)
SELECT h.customer_id, 'party_headcount_6d' AS flag_type, TIMESTAMPTZ '2025-12-31 00:00:00+00' AS triggered_date, 'high' AS priority,
       h.party_id, coalesce(y.n, 0)::BIGINT AS yes_count
FROM h LEFT JOIN y USING (party_id) WHERE h.party_day = DATE '2025-12-31' + 6
"""
