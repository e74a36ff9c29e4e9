"""Visits: the check-in table, visit reports, pass transfers and non-member engagement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from belay import config
from belay.functions.contacts import strip
from belay.functions.dates import elapsed_days, midnight, month_of
from belay.operators.sequence import previous_time
from belay.operators.upsert import upsert_by_key
from belay.plans.common import checkins
from belay.plans.memberships import roster, with_features
from belay.sources.parts import parts_of, read_parts, write_parts
from belay.sources.sinks import keep_snapshot, warehouse
from belay.sources.tables import read_table

UNKNOWN = "UNKNOWN"


def _day_pass(c: Column) -> Column:
    return F.coalesce(F.lower(c).contains("day pass"), F.lit(False))


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- check-in table

CHECKIN_COLUMNS = ["checkin_id", "customer_id", "customer_first_name", "customer_last_name",
                   "customer_email", "customer_birthday", "checkin_datetime", "entry_method",
                   "entry_method_description", "location_name", "free_entry_reason",
                   "is_free_entry", "ingested_at"]


def with_free_entry(df: DataFrame) -> DataFrame:
    r = F.col("free_entry_reason")
    return df.withColumn("is_free_entry", r.isNotNull() & (F.length(strip(r)) > 0))


def merge_checkins(stored: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Keep-last merge by check-in id, newest ``ingested_at`` winning, then the greatest row.

    Order-independent and idempotent: any split of the deliveries into
    batches merged one after another gives the same table.
    """
    ties = [c for c in CHECKIN_COLUMNS if c not in ("checkin_id", "ingested_at")]
    merged = upsert_by_key(stored, with_free_entry(deliveries).select(*CHECKIN_COLUMNS),
                           ["checkin_id"], ["ingested_at", *ties], keep="last")
    return merged.select(*CHECKIN_COLUMNS)


def store_checkins(deliveries: DataFrame, root: str) -> DataFrame:
    """Merge deliveries into the stored check-in table and return all of it.

    The table is kept by month of the visit.  Only months that hold a
    delivered visit, or the stored row of one, are written anew; of all
    others no more than the ids are read.
    """
    spark = deliveries.sparkSession
    month = F.coalesce(F.date_format("checkin_datetime", "yyyy-MM"), F.lit("none"))
    ids = read_parts(spark, root, "checkins")
    if ids is None:
        write_parts(merge_checkins(None, deliveries), root, "checkins", month)
    else:
        held = ids.join(deliveries.select("checkin_id"), "checkin_id", "left_semi").select(F.col("_part").alias("month"))
        touched = parts_of(held.union(deliveries.select(month)), F.col("month"))
        stored = read_parts(spark, root, "checkins", touched).drop("_part")
        write_parts(merge_checkins(stored, deliveries), root, "checkins", month, replaced=touched)
    return read_parts(spark, root, "checkins").select(*CHECKIN_COLUMNS)


def checkins_upsert(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE,
                    out: str | None = None) -> DataFrame:
    """Merge delivered visits into the stored check-in table; on the first of a month keep a dated copy."""
    root = out or warehouse(spark, base)
    merged = store_checkins(read_table(spark, base, "visits"), root)
    keep_snapshot(merged, root, "checkins", as_of)
    return merged


def checkin_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Delivered visit rows against distinct check-ins per day and location."""
    raw = read_table(spark, base, "visits")
    key = [F.to_date("checkin_datetime").alias("visit_date"),
           F.coalesce("location_name", F.lit(UNKNOWN)).alias("location_name")]
    left = raw.groupBy(*key, "checkin_id").agg(F.count(F.lit(1)).alias("_c")) \
        .groupBy("visit_date", "location_name").agg(
        F.sum("_c").alias("delivered"), F.count_if(F.col("_c") > 1).alias("duplicate_ids"))
    right = checkins(raw, "checkin_datetime", "location_name").groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_checkins"))
    out = left.join(right, ["visit_date", "location_name"], "full_outer")
    d = F.coalesce("delivered", F.lit(0)).cast("bigint")
    r = F.coalesce("distinct_checkins", F.lit(0)).cast("bigint")
    return out.select("visit_date", "location_name", d.alias("delivered"), r.alias("distinct_checkins"),
                      F.coalesce("duplicate_ids", F.lit(0)).cast("bigint").alias("duplicate_ids"),
                      F.when(d == r, "match").otherwise("count mismatch").alias("label"))


_V = """v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY checkin_id ORDER BY ingested_at DESC, customer_id DESC NULLS LAST, customer_first_name DESC NULLS LAST, customer_last_name DESC NULLS LAST, customer_email DESC NULLS LAST, customer_birthday DESC NULLS LAST, checkin_datetime DESC NULLS LAST, entry_method DESC NULLS LAST, entry_method_description DESC NULLS LAST, location_name DESC NULLS LAST, free_entry_reason DESC NULLS LAST) rn FROM visits) WHERE rn = 1)"""

CHECKIN_RECONCILE_SQL = "WITH " + _V + """,
l AS (SELECT checkin_datetime::DATE AS d, coalesce(location_name, 'UNKNOWN') AS loc, checkin_id, count(*) AS c FROM visits GROUP BY ALL),
la AS (SELECT d, loc, sum(c) AS delivered, count(*) FILTER (WHERE c > 1) AS dup FROM l GROUP BY ALL),
ra AS (SELECT checkin_datetime::DATE AS d, coalesce(location_name, 'UNKNOWN') AS loc, count(*) AS n FROM v GROUP BY ALL)
SELECT coalesce(la.d, ra.d) AS visit_date, coalesce(la.loc, ra.loc) AS location_name,
       coalesce(la.delivered, 0)::BIGINT AS delivered, coalesce(ra.n, 0)::BIGINT AS distinct_checkins,
       coalesce(la.dup, 0)::BIGINT AS duplicate_ids,
       CASE WHEN coalesce(la.delivered, 0) = coalesce(ra.n, 0) THEN 'match' ELSE 'count mismatch' END AS label
FROM la FULL OUTER JOIN ra ON la.d = ra.d AND la.loc = ra.loc
"""

CHECKINS_UPSERT_SQL = "WITH " + _V + """
SELECT checkin_id, customer_id, customer_first_name, customer_last_name, customer_email, customer_birthday,
       checkin_datetime, entry_method, entry_method_description, location_name, free_entry_reason,
       free_entry_reason IS NOT NULL AND length(regexp_replace(free_entry_reason, '^\\s+|\\s+$', '', 'g')) > 0 AS is_free_entry,
       ingested_at
FROM v
"""


# ---------------------------------------------------------------- visit reports

def label_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Distinct entry descriptions and free-entry reasons with count and share."""
    v = checkins(read_table(spark, base, "visits"), "entry_method_description", "free_entry_reason")
    pairs = F.explode(F.array(
        F.struct(F.lit("entry_method_description").alias("column_name"),
                 F.col("entry_method_description").alias("value")),
        F.struct(F.lit("free_entry_reason").alias("column_name"), F.col("free_entry_reason").alias("value"))))
    long = v.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("visits"))
    totals = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("_total"))
    out = counts.join(F.broadcast(totals), "column_name")
    return out.select("column_name", "value", "visits",
                      (F.lit(100.0) * F.col("visits") / F.col("_total")).alias("share"))


LABEL_FREQUENCIES_SQL = "WITH " + _V + """,
l AS (SELECT 'entry_method_description' AS column_name, entry_method_description AS value FROM v WHERE entry_method_description IS NOT NULL
      UNION ALL SELECT 'free_entry_reason', free_entry_reason FROM v WHERE free_entry_reason IS NOT NULL)
SELECT column_name, value, count(*) AS visits,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM l GROUP BY column_name, value
"""


def entry_method_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Visits per month by entry method, with an ALL row per month and its guest share."""
    v = checkins(read_table(spark, base, "visits"), "checkin_datetime", "entry_method").select(
        month_of(F.to_date("checkin_datetime")).alias("month"),
        F.coalesce("entry_method", F.lit(UNKNOWN)).alias("entry_method"))
    r = v.rollup("month", "entry_method").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("entry_method") == "GUE").alias("_gue"),
        F.grouping("entry_method").alias("_all"))
    r = r.where(F.col("month").isNotNull())
    return r.select("month", F.when(F.col("_all") == 1, "ALL").otherwise(F.col("entry_method")).alias("entry_method"),
                    "visits",
                    F.when(F.col("_all") == 1, F.lit(100.0) * F.col("_gue") / F.col("visits")).alias("guest_share"))


ENTRY_METHOD_MONTHLY_SQL = "WITH " + _V + """,
m AS (SELECT date_trunc('month', checkin_datetime::DATE)::DATE AS month, coalesce(entry_method, 'UNKNOWN') AS em FROM v)
SELECT month, em AS entry_method, count(*) AS visits, NULL::DOUBLE AS guest_share FROM m GROUP BY ALL
UNION ALL
SELECT month, 'ALL', count(*), 100.0 * count(*) FILTER (WHERE em = 'GUE') / count(*) FROM m GROUP BY month
"""


def trailing_visit_kpis(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE) -> DataFrame:
    """Visits and day-pass share over the last 1, 7 and 30 days, and the weekly change."""
    v = checkins(read_table(spark, base, "visits"), "checkin_datetime", "entry_method_description").select(
        F.to_date("checkin_datetime").alias("d"), _day_pass(F.col("entry_method_description")).alias("dp"))
    a = F.lit(as_of)

    def within(lo: int, hi: int) -> Column:
        return F.col("d").between(F.date_sub(a, lo), F.date_sub(a, hi))

    one = v.where(F.col("d").between(F.date_sub(a, 29), a)).agg(
        *[F.count_if(within(n - 1, 0)).alias(f"v{n}") for n in (1, 7, 30)],
        *[F.count_if(within(n - 1, 0) & F.col("dp")).alias(f"p{n}") for n in (1, 7, 30)],
        F.count_if(within(13, 7)).alias("prev7"))
    rows = F.array(*[F.struct(F.lit(n).alias("window_days"), F.col(f"v{n}").alias("visits"),
                              F.col(f"p{n}").alias("day_pass_visits"),
                              (F.col("prev7") if n == 7 else F.lit(None).cast("bigint")).alias("prev_visits"))
                     for n in (1, 7, 30)])
    out = one.select(F.explode(rows).alias("r")).select("r.*")
    return out.select(
        "window_days", "visits", "day_pass_visits",
        F.when(F.col("visits") > 0, F.lit(100.0) * F.col("day_pass_visits") / F.col("visits")).alias("day_pass_share"),
        "prev_visits",
        F.when(F.col("prev_visits") > 0,
               F.lit(100.0) * (F.col("visits") - F.col("prev_visits")) / F.col("prev_visits")).alias("change_pct"))


TRAILING_VISIT_KPIS_SQL = "WITH " + _V + """,
d AS (SELECT checkin_datetime::DATE AS d, coalesce(contains(lower(entry_method_description), 'day pass'), false) AS dp FROM v),
w AS (SELECT * FROM (VALUES (1), (7), (30)) t(n)),
a AS (SELECT n, count(d.d) FILTER (WHERE d.d BETWEEN DATE '2025-12-31' - (n - 1) AND DATE '2025-12-31') AS visits,
             count(d.d) FILTER (WHERE d.d BETWEEN DATE '2025-12-31' - (n - 1) AND DATE '2025-12-31' AND dp) AS dpv,
             count(d.d) FILTER (WHERE d.d BETWEEN DATE '2025-12-31' - 13 AND DATE '2025-12-31' - 7) AS prev
      FROM w, d GROUP BY n)
SELECT w.n::INTEGER AS window_days, coalesce(a.visits, 0)::BIGINT AS visits, coalesce(a.dpv, 0)::BIGINT AS day_pass_visits,
       CASE WHEN a.visits > 0 THEN 100.0 * a.dpv / a.visits END AS day_pass_share,
       CASE WHEN w.n = 7 THEN coalesce(a.prev, 0) END::BIGINT AS prev_visits,
       CASE WHEN w.n = 7 AND a.prev > 0 THEN 100.0 * (a.visits - a.prev) / a.prev END AS change_pct
FROM w LEFT JOIN a USING (n)
"""


def visit_profile(spark: SparkSession, base: str, as_of: dt.date = config.AS_OF_DATE,
                  zone: str = config.BUSINESS_ZONE, days: int = 30) -> DataFrame:
    """Visits by local weekday (1 = Monday) and hour over the last ``days`` days."""
    v = checkins(read_table(spark, base, "visits"), "checkin_datetime")
    local = F.from_utc_timestamp("checkin_datetime", zone)
    v = v.select(local.alias("t")).where(
        F.to_date("t").between(F.date_sub(F.lit(as_of), days - 1), F.lit(as_of)))
    g = v.groupBy((F.weekday("t") + 1).alias("weekday"), F.hour("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"))
    total = F.sum("visits").over(Window.partitionBy())
    return g.select(F.col("weekday").cast("int"), F.col("hour").cast("int"), "visits",
                    (F.lit(100.0) * F.col("visits") / total).alias("share"))


VISIT_PROFILE_SQL = "WITH " + _V + """,
l AS (SELECT timezone('America/Chicago', checkin_datetime) AS t FROM v),
f AS (SELECT * FROM l WHERE t::DATE BETWEEN DATE '2025-12-31' - 29 AND DATE '2025-12-31')
SELECT isodow(t)::INTEGER AS weekday, hour(t)::INTEGER AS hour, count(*) AS visits,
       100.0 * count(*) / (SELECT count(*) FROM f) AS share
FROM f GROUP BY ALL
"""


def frequent_visitors(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF,
                      n: int = 10, min_visits: int = 4, days: int = 30) -> DataFrame:
    """Top day-pass users by visits in the last ``days`` days, with at least ``min_visits``."""
    ts = _ts(as_of)
    v = checkins(read_table(spark, base, "visits"), "customer_id", "checkin_datetime", "entry_method_description").where(
        _day_pass(F.col("entry_method_description"))
        & (F.col("checkin_datetime") > ts - F.expr(f"INTERVAL {days} DAYS"))
        & (F.col("checkin_datetime") <= ts) & F.col("customer_id").isNotNull())
    g = v.groupBy("customer_id").agg(F.count(F.lit(1)).alias("visits"),
                                     F.max("checkin_datetime").alias("last_visit")) \
        .where(F.col("visits") >= min_visits)
    order = [F.col("visits").desc(), F.col("customer_id")]
    top = g.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "visits", "last_visit")


FREQUENT_VISITORS_SQL = "WITH " + _V + """,
g AS (SELECT customer_id, count(*) AS visits, max(checkin_datetime) AS last_visit FROM v
      WHERE contains(lower(entry_method_description), 'day pass') AND customer_id IS NOT NULL
        AND checkin_datetime > TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 30 DAY
        AND checkin_datetime <= TIMESTAMPTZ '2025-12-31 00:00:00+00'
      GROUP BY 1 HAVING count(*) >= 4)
SELECT row_number() OVER (ORDER BY visits DESC, customer_id)::INTEGER AS rank, customer_id, visits, last_visit
FROM g ORDER BY visits DESC, customer_id LIMIT 10
"""


def table_freshness(spark: SparkSession, base: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Freshness of landed visit data per location from ingestion times."""
    ts = _ts(as_of)
    v = read_table(spark, base, "visits")
    g = v.groupBy(F.coalesce("location_name", F.lit(UNKNOWN)).alias("location_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(F.col("ingested_at") <= ts, F.col("ingested_at"))).alias("last_ingested"))
    age = (F.unix_micros(ts) - F.unix_micros(F.col("last_ingested"))) / F.lit(3_600_000_000.0)
    return g.select("location_name", "rows", "last_ingested", age.alias("age_hours"),
                    F.when(age < 6, "Fresh").when(age < 24, "Aging").otherwise("Stale").alias("status"))


TABLE_FRESHNESS_SQL = """
WITH g AS (SELECT coalesce(location_name, 'UNKNOWN') AS location_name, count(*) AS rows,
                  max(ingested_at) FILTER (WHERE ingested_at <= TIMESTAMPTZ '2025-12-31 00:00:00+00') AS last_ingested
           FROM visits GROUP BY 1),
a AS (SELECT *, (epoch_us(TIMESTAMPTZ '2025-12-31 00:00:00+00') - epoch_us(last_ingested)) / 3600000000.0 AS age_hours FROM g)
SELECT location_name, rows, last_ingested, age_hours,
       CASE WHEN age_hours < 6 THEN 'Fresh' WHEN age_hours < 24 THEN 'Aging' ELSE 'Stale' END AS status
FROM a
"""


# ---------------------------------------------------------------- non-member visits

PASS_VISIT_COLUMNS = ("customer_id", "checkin_datetime", "entry_method_description")


def membership_intervals(contracts: DataFrame) -> DataFrame:
    """[start midnight, end midnight] per person listed on a contract."""
    r = roster(contracts.where(F.col("start_date").isNotNull()))
    return r.select("customer_id", midnight(F.col("start_date")).alias("_s"),
                    midnight(F.col("end_date")).alias("_e")).where(F.col("customer_id").isNotNull()).distinct()


def non_members(visits: DataFrame, contracts: DataFrame) -> DataFrame:
    """Pass visits outside every membership interval of the visitor (interval anti-join)."""
    v = visits.where(F.coalesce(F.lower("entry_method_description").contains("pass"), F.lit(False))
                     & F.col("customer_id").isNotNull())
    m = membership_intervals(contracts).withColumnRenamed("customer_id", "_cid")
    inside = ((v.customer_id == m._cid) & (v.checkin_datetime >= m._s)
              & (m._e.isNull() | (v.checkin_datetime <= m._e)))
    return v.join(m, inside, "left_anti")


def non_member_visits(spark: SparkSession, base: str) -> DataFrame:
    """Pass visits that fall outside every membership the visitor holds."""
    v = checkins(read_table(spark, base, "visits"), *PASS_VISIT_COLUMNS)
    nm = non_members(v, read_table(spark, base, "contracts"))
    return nm.select("checkin_id", "customer_id", "checkin_datetime", "entry_method_description")


_NM = """m AS (SELECT DISTINCT u.customer_id AS cid, start_date::TIMESTAMPTZ AS s, end_date::TIMESTAMPTZ AS e
          FROM (SELECT start_date, end_date, unnest(all_customers) AS u FROM contracts WHERE start_date IS NOT NULL)),
nm AS (SELECT * FROM v WHERE contains(lower(entry_method_description), 'pass') AND customer_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM m WHERE m.cid = v.customer_id AND v.checkin_datetime >= m.s
                       AND (m.e IS NULL OR v.checkin_datetime <= m.e)))"""

NON_MEMBER_VISITS_SQL = "WITH " + _V + "," + _NM + """
SELECT checkin_id, customer_id, checkin_datetime, entry_method_description FROM nm
"""


def visit_recency(spark: SparkSession, base: str) -> DataFrame:
    """Each non-member pass visit by the gap to the customer's previous visit."""
    v = checkins(read_table(spark, base, "visits"), *PASS_VISIT_COLUMNS).where(F.col("customer_id").isNotNull())
    nm = non_members(v, read_table(spark, base, "contracts")).select("checkin_id")
    prev = previous_time(v.select("checkin_id", "customer_id", "checkin_datetime"),
                         "customer_id", "checkin_datetime")
    t = prev.join(nm, "checkin_id", "left_semi")
    gap = elapsed_days(F.col("checkin_datetime"), F.col("previous_checkin_datetime"))
    return t.select("checkin_id", "customer_id", F.col("previous_checkin_datetime").alias("previous_visit"),
                    gap.alias("gap_days"),
                    F.when(F.col("previous_checkin_datetime").isNull(), "New").when(gap <= 60, "up to 60")
                    .when(gap <= 180, "up to 180").otherwise("longer").alias("recency"))


VISIT_RECENCY_SQL = "WITH " + _V + "," + _NM + """,
p AS (SELECT nm.checkin_id, nm.customer_id, nm.checkin_datetime,
             (SELECT max(x.checkin_datetime) FROM v x WHERE x.customer_id = nm.customer_id AND x.checkin_datetime < nm.checkin_datetime) AS prev
      FROM nm),
g AS (SELECT *, floor((epoch_us(checkin_datetime) - epoch_us(prev)) / 86400000000.0)::INTEGER AS gap FROM p)
SELECT checkin_id, customer_id, prev AS previous_visit, gap AS gap_days,
       CASE WHEN prev IS NULL THEN 'New' WHEN gap <= 60 THEN 'up to 60' WHEN gap <= 180 THEN 'up to 180' ELSE 'longer' END AS recency
FROM g
"""


def count_since(anchors: DataFrame, events: DataFrame, key: str, since: str, ts: str,
                label: str = "window") -> DataFrame:
    """Count each key's events at or after its anchor time ``since``.

    Whole days after the anchor's day come from a per-(key, day)
    pre-aggregate; only the anchor's own day is compared event by event, on
    an equi-join of (key, day), so no join ever holds all of a hot key.
    """
    daily = events.groupBy(key, F.to_date(ts).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    a = anchors.select(key, label, since, F.to_date(since).alias("_ad"))
    full = a.join(daily, key).where(F.col("_d") > F.col("_ad")) \
        .groupBy(key, label).agg(F.sum("_n").alias("_full"))
    ev = events.select(key, ts, F.to_date(ts).alias("_d"))
    edge = a.join(ev.withColumnRenamed("_d", "_ad"), [key, "_ad"]).where(F.col(ts) >= F.col(since))
    edge = edge.groupBy(key, label).agg(F.count(F.lit(1)).alias("_edge"))
    out = a.join(full, [key, label], "left").join(edge, [key, label], "left")
    return out.select(key, label, (F.coalesce("_full", F.lit(0)) + F.coalesce("_edge", F.lit(0)))
                      .cast("bigint").alias("count"))


def visitor_engagement(spark: SparkSession, base: str, windows=(60, 180, 365)) -> DataFrame:
    """Per non-member visitor: latest pass visit, the one before, the gap, trailing counts."""
    v = checkins(read_table(spark, base, "visits"), *PASS_VISIT_COLUMNS) \
        .where(F.col("customer_id").isNotNull())
    nm = non_members(v, read_table(spark, base, "contracts")) \
        .select("checkin_id", "customer_id", "checkin_datetime")
    nm = previous_time(nm, "customer_id", "checkin_datetime")
    per = nm.groupBy("customer_id").agg(
        F.max("checkin_datetime").alias("latest"),
        F.max_by("previous_checkin_datetime", "checkin_datetime").alias("prior"),
        F.count(F.lit(1)).alias("pass_visits"))
    anchors = per.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("window"), (F.col("latest") - F.expr(f"INTERVAL {n} DAYS")).alias("since"))
        for n in windows])).alias("a")).select("customer_id", "a.*")
    counts = count_since(anchors, v.select("customer_id", "checkin_datetime"), "customer_id", "since",
                         "checkin_datetime")
    wide = counts.groupBy("customer_id").pivot("window", list(windows)).agg(F.first("count"))
    out = per.join(wide, "customer_id", "left")
    return out.select("customer_id", "latest", "prior",
                      elapsed_days(F.col("latest"), F.col("prior")).alias("gap_days"), "pass_visits",
                      *[F.coalesce(F.col(str(n)), F.lit(0)).cast("bigint").alias(f"visits_{n}") for n in windows])


VISITOR_ENGAGEMENT_SQL = "WITH " + _V + "," + _NM + """,
l AS (SELECT customer_id, max(checkin_datetime) AS latest, count(*) AS pass_visits FROM nm GROUP BY 1),
p AS (SELECT l.*, (SELECT max(x.checkin_datetime) FROM nm x WHERE x.customer_id = l.customer_id AND x.checkin_datetime < l.latest) AS prior FROM l)
SELECT customer_id, latest, prior, floor((epoch_us(latest) - epoch_us(prior)) / 86400000000.0)::INTEGER AS gap_days, pass_visits,
       (SELECT count(*) FROM v x WHERE x.customer_id = p.customer_id AND x.checkin_datetime >= p.latest - INTERVAL 60 DAY) AS visits_60,
       (SELECT count(*) FROM v x WHERE x.customer_id = p.customer_id AND x.checkin_datetime >= p.latest - INTERVAL 180 DAY) AS visits_180,
       (SELECT count(*) FROM v x WHERE x.customer_id = p.customer_id AND x.checkin_datetime >= p.latest - INTERVAL 365 DAY) AS visits_365
FROM p
"""


def family_visits(spark: SparkSession, base: str, min_size: int = 2) -> DataFrame:
    """Day-pass visits by two or more people sharing a last name on one date."""
    v = checkins(read_table(spark, base, "visits"), "customer_id", "customer_last_name", "checkin_datetime", "entry_method_description").where(
        _day_pass(F.col("entry_method_description")) & F.col("customer_last_name").isNotNull())
    v = v.select("checkin_id", F.to_date("checkin_datetime").alias("visit_date"),
                 F.lower(strip(F.col("customer_last_name"))).alias("last_name"), "customer_id")
    sizes = v.groupBy("last_name", "visit_date").agg(F.count(F.lit(1)).alias("group_size")) \
        .where(F.col("group_size") >= min_size)
    return v.join(sizes, ["last_name", "visit_date"]).select(
        "checkin_id", "visit_date", "last_name", "customer_id", "group_size")


FAMILY_VISITS_SQL = "WITH " + _V + """,
f AS (SELECT checkin_id, checkin_datetime::DATE AS visit_date,
             lower(regexp_replace(customer_last_name, '^\\s+|\\s+$', '', 'g')) AS last_name, customer_id
      FROM v WHERE contains(lower(entry_method_description), 'day pass') AND customer_last_name IS NOT NULL),
g AS (SELECT *, count(*) OVER (PARTITION BY last_name, visit_date) AS group_size FROM f)
SELECT checkin_id, visit_date, last_name, customer_id, group_size FROM g WHERE group_size >= 2
"""


# ---------------------------------------------------------------- pass transfers

TRANSFER_COLUMNS = ("customer_id", "checkin_datetime", "entry_method", "entry_method_description")


def parse_transfers(visits: DataFrame) -> DataFrame:
    """Visits on someone else's pass: '<type> from <name>' with an optional
    ' (<n> remaining)' suffix; guest visits must say 'Guest Pass from'."""
    d = F.col("entry_method_description")
    em = F.col("entry_method")
    cand = visits.where(em.isin("ENT", "GUE") & d.contains(" from ")
                        & ((em == "ENT") | d.contains("Guest Pass from")))
    pass_type = strip(F.substring_index(d, " from ", 1))
    rest = F.expr("substring(entry_method_description, instr(entry_method_description, ' from ') + 6)")
    name = strip(F.substring_index(rest, " (", 1))
    remaining = F.regexp_extract(d, r" \((\d+) remaining\)$", 1)
    low_type = F.lower(pass_type)
    out = cand.select(
        "checkin_id", "checkin_datetime",
        F.when(em == "ENT", "entry").otherwise("guest").alias("transfer_type"),
        pass_type.alias("pass_type"), name.alias("purchaser_name"),
        F.col("customer_id").alias("user_customer_id"),
        F.when(remaining != "", remaining.cast("int")).alias("remaining_count"),
        (low_type.contains("punch") | low_type.contains("climb")).alias("is_punch_pass"),
        (low_type.contains("youth") | low_type.contains("under 14")).alias("is_youth_pass"))
    return out.where((F.length("purchaser_name") > 0) & (F.instr(d, " from ") > 1))


def pass_transfers_extract(spark: SparkSession, base: str) -> DataFrame:
    """Visits made on someone else's pass, parsed into type, purchaser and count."""
    return parse_transfers(checkins(read_table(spark, base, "visits"), *TRANSFER_COLUMNS))


_TRANSFERS = """t AS (
  SELECT checkin_id, checkin_datetime, CASE WHEN entry_method = 'ENT' THEN 'entry' ELSE 'guest' END AS transfer_type,
         regexp_replace(split_part(entry_method_description, ' from ', 1), '^\\s+|\\s+$', '', 'g') AS pass_type,
         regexp_replace(split_part(substr(entry_method_description, strpos(entry_method_description, ' from ') + 6), ' (', 1), '^\\s+|\\s+$', '', 'g') AS purchaser_name,
         customer_id AS user_customer_id,
         TRY_CAST(nullif(regexp_extract(entry_method_description, ' \\((\\d+) remaining\\)$', 1), '') AS INTEGER) AS remaining_count
  FROM v WHERE entry_method IN ('ENT', 'GUE') AND strpos(entry_method_description, ' from ') > 1
    AND (entry_method = 'ENT' OR contains(entry_method_description, 'Guest Pass from'))),
tt AS (SELECT *, contains(lower(pass_type), 'punch') OR contains(lower(pass_type), 'climb') AS is_punch_pass,
              contains(lower(pass_type), 'youth') OR contains(lower(pass_type), 'under 14') AS is_youth_pass
       FROM t WHERE length(purchaser_name) > 0)"""

PASS_TRANSFERS_EXTRACT_SQL = "WITH " + _V + "," + _TRANSFERS + """
SELECT checkin_id, checkin_datetime, transfer_type, pass_type, purchaser_name, user_customer_id, remaining_count,
       is_punch_pass, is_youth_pass FROM tt
"""


def transfer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pass transfers by transfer and pass kind, with distinct purchasers, users and dates."""
    t = parse_transfers(checkins(read_table(spark, base, "visits"), *TRANSFER_COLUMNS))
    kind = F.when(F.col("is_punch_pass"), "punch").when(F.col("is_youth_pass"), "youth").otherwise("other")
    return t.groupBy("transfer_type", kind.alias("pass_kind")).agg(
        F.count(F.lit(1)).alias("transfers"), F.countDistinct("purchaser_name").alias("purchasers"),
        F.countDistinct("user_customer_id").alias("users"),
        F.min(F.to_date("checkin_datetime")).alias("first_date"),
        F.max(F.to_date("checkin_datetime")).alias("last_date"))


TRANSFER_SUMMARY_SQL = "WITH " + _V + "," + _TRANSFERS + """
SELECT transfer_type, CASE WHEN is_punch_pass THEN 'punch' WHEN is_youth_pass THEN 'youth' ELSE 'other' END AS pass_kind,
       count(*) AS transfers, count(DISTINCT purchaser_name) AS purchasers, count(DISTINCT user_customer_id) AS users,
       min(checkin_datetime::DATE) AS first_date, max(checkin_datetime::DATE) AS last_date
FROM tt GROUP BY ALL
"""


def top_sharers(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Purchasers whose passes are used most by others, with their commonest pass type."""
    t = parse_transfers(checkins(read_table(spark, base, "visits"), *TRANSFER_COLUMNS))
    g = t.groupBy("purchaser_name").agg(
        F.count(F.lit(1)).alias("shares"), F.mode("pass_type", True).alias("top_type"),
        F.count_if("is_youth_pass").alias("youth"), F.count_if("is_punch_pass").alias("punch"))
    order = [F.col("shares").desc(), F.col("purchaser_name")]
    top = g.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "purchaser_name", "shares", "top_type", "youth", "punch")


TOP_SHARERS_SQL = "WITH " + _V + "," + _TRANSFERS + """,
ty AS (SELECT purchaser_name, pass_type, count(*) AS c FROM tt GROUP BY ALL),
m AS (SELECT purchaser_name, arg_min(pass_type, (-c, pass_type)) AS top_type FROM ty GROUP BY 1),
g AS (SELECT purchaser_name, count(*) AS shares, count(*) FILTER (WHERE is_youth_pass) AS youth,
             count(*) FILTER (WHERE is_punch_pass) AS punch FROM tt GROUP BY 1)
SELECT row_number() OVER (ORDER BY shares DESC, purchaser_name)::INTEGER AS rank, g.purchaser_name, shares, m.top_type, youth, punch
FROM g JOIN m USING (purchaser_name) ORDER BY shares DESC, purchaser_name LIMIT 10
"""


# ---------------------------------------------------------------- sharing

def shared_entitlements(spark: SparkSession, base: str) -> DataFrame:
    """Solo plans or passes used by more than one distinct person.

    Passes are keyed by purchaser name and pass type from visits made on
    someone else's pass; their users are the distinct visiting customers.
    Solo plans are keyed by membership id; their users are the distinct
    people listed on the contract and their uses the visits those people
    made while it ran.  Only keys with two or more users are kept, with
    uses and first and last use.
    """
    v = checkins(read_table(spark, base, "visits"), *TRANSFER_COLUMNS)
    t = parse_transfers(v)
    passes = t.groupBy(F.lit("pass").alias("kind"),
                       F.concat_ws(" | ", "purchaser_name", "pass_type").alias("entitlement")).agg(
        F.countDistinct("user_customer_id").alias("users"), F.count(F.lit(1)).alias("uses"),
        F.min("checkin_datetime").alias("first_use"), F.max("checkin_datetime").alias("last_use"))

    c = with_features(read_table(spark, base, "contracts")).where(F.col("size") == "solo")
    people = roster(c).select("membership_id", "customer_id", "start_date", "end_date")
    daily = v.groupBy("customer_id", F.to_date("checkin_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("checkin_datetime").alias("first"), F.max("checkin_datetime").alias("last"))
    used = people.join(daily, "customer_id").where(
        (F.col("day") >= F.col("start_date")) & (F.col("end_date").isNull() | (F.col("day") <= F.col("end_date"))))
    listed = people.groupBy("membership_id").agg(F.countDistinct("customer_id").alias("listed"))
    use = used.groupBy("membership_id").agg(
        F.sum("n").alias("uses"), F.min("first").alias("first_use"), F.max("last").alias("last_use"))
    plans = listed.join(use, "membership_id", "left").select(
        F.lit("solo plan").alias("kind"), F.col("membership_id").cast("string").alias("entitlement"),
        F.col("listed").alias("users"),
        F.coalesce("uses", F.lit(0)).alias("uses"), "first_use", "last_use")
    return passes.unionByName(plans).where(F.col("users") > 1)
