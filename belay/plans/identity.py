"""Contacts, A/B groups, similar emails, identity resolution and name matching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.functions.contacts import (email_key, email_norm, is_missing_contact, name_norm,
                                      phone_match, phone_norm, strip)
from belay.functions.edit import indel_distance
from belay.functions.hashing import ab_basis, ab_group_of
from belay.operators.forest import forest_roots
from belay.operators.similarity import candidate_pairs, candidate_pairs_shorter, close_pairs
from belay.plans.common import checkins
from belay.plans.visits import TRANSFER_COLUMNS, parse_transfers
from belay.sources.sinks import read_current, store, warehouse
from belay.sources.tables import read_table


def standardized_contacts(patrons: DataFrame) -> DataFrame:
    return patrons.select(
        "customer_id", email_norm(F.col("email")).alias("email_norm"),
        phone_norm(F.col("phone")).alias("phone_norm"), phone_match(F.col("phone")).alias("phone_match"),
        name_norm(F.col("first_name"), F.col("last_name")).alias("name_norm"))


def contact_standardize(spark: SparkSession, base: str) -> DataFrame:
    """Normalized email, strict and matching phone, and name of every patron."""
    return standardized_contacts(read_table(spark, base, "patrons"))


_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
_EMAIL_SQL = f"CASE WHEN regexp_matches(lower({_TRIM.format('email')}), '@.*\\.') THEN lower({_TRIM.format('email')}) END"
_PHONE_DIGITS_SQL = "regexp_replace(regexp_replace(phone, '\\.0$', ''), '[^0-9]', '', 'g')"
_PHONE_SQL = (f"CASE WHEN length({_PHONE_DIGITS_SQL}) = 10 THEN '+1' || {_PHONE_DIGITS_SQL} "
              f"WHEN length({_PHONE_DIGITS_SQL}) = 11 AND starts_with({_PHONE_DIGITS_SQL}, '1') THEN '+' || {_PHONE_DIGITS_SQL} END")

CONTACT_STANDARDIZE_SQL = f"""
WITH n AS (SELECT customer_id, {_EMAIL_SQL} AS email_norm, {_PHONE_SQL} AS phone_norm,
                  trim(regexp_replace(regexp_replace(lower(concat_ws(' ', first_name, last_name)), '[^a-z]', ' ', 'g'), ' +', ' ', 'g')) AS nm
           FROM patrons)
SELECT customer_id, email_norm, phone_norm, right(phone_norm, 10) AS phone_match, nullif(nm, '') AS name_norm FROM n
"""


def ab_groups(patrons: DataFrame, even_split: bool = False) -> DataFrame:
    value, kind = ab_basis(F.col("email"), F.col("phone"), F.col("customer_id"))
    return patrons.select("customer_id", kind.alias("basis"), ab_group_of(value, even_split).alias("ab_group"))


def ab_group_assignment(spark: SparkSession, base: str) -> DataFrame:
    """A stable A/B group for every patron from the MD5 of their contact."""
    return ab_groups(read_table(spark, base, "patrons"))


_AB_SQL = f"""
b AS (SELECT customer_id, lower({_TRIM.format('email')}) AS e, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM patrons),
c AS (SELECT customer_id, CASE WHEN e IS NOT NULL AND e <> '' THEN 'email' WHEN d IS NOT NULL AND d <> '' THEN 'phone' ELSE 'id' END AS basis,
             CASE WHEN e IS NOT NULL AND e <> '' THEN e WHEN d IS NOT NULL AND d <> '' THEN d ELSE customer_id::VARCHAR END AS v FROM b),
g AS (SELECT customer_id, basis, CASE WHEN ('0x' || right(md5(v), 1))::INTEGER % 10 <= 4 THEN 'A' ELSE 'B' END AS ab_group FROM c)"""

AB_GROUP_ASSIGNMENT_SQL = "WITH " + _AB_SQL + " SELECT * FROM g"


# ---------------------------------------------------------------- similar emails

def _email_parts(emails: DataFrame, col: str = "email") -> DataFrame:
    # A set number of parts: few short addresses become many rows, which one task should not have to make.
    parts = int(emails.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = emails.select(F.col(col).alias("email")).where(F.col("email").isNotNull()).distinct().repartition(parts)
    dom = F.substring_index(F.col("email"), "@", -1)
    return e.select("email", dom.alias("domain"),
                    F.expr("substring(email, 1, length(email) - length(substring_index(email, '@', -1)) - 1)")
                    .alias("local"), F.length("email").alias("L"))


def similar_emails(emails: DataFrame, col: str = "email") -> DataFrame:
    """Pairs of distinct addresses on one domain with 1 - distance / longer length >= 0.90.

    The test is done in integers (10 * distance <= longer length).  Both
    ways to candidates are lossless.  Addresses under 40 characters may
    differ by three edits at most and meet on nearly equal halves of the local
    part, so people who share only a first name or a surname do not meet.
    Longer ones keep one of the local part's segments intact and meet on that.
    """
    parts = _email_parts(emails, col)
    bound = {"max_edits": lambda L: F.floor(L / 10).cast("int"), "max_partner_len": lambda L: F.floor(L * 10 / 9).cast("int")}
    cand = close_pairs(parts.where("L < 40"), "email", "domain", "local", "L", **bound).unionByName(
        candidate_pairs(parts.where("L >= 36"), "email", "domain", "local", "L", **bound))
    longer = F.greatest(F.length("left_id"), F.length("right_id"))
    # Gives up, with -1, once the bound is passed.
    ok = cand.withColumn("_L", longer).withColumn("_d", F.expr("levenshtein(left_id, right_id, int(_L div 10))")) \
        .where(F.col("_d") >= 0) \
        .where("substring_index(left_id, '@', -1) = substring_index(right_id, '@', -1)")
    pairs = ok.select(F.least("left_id", "right_id").alias("email_1"),
                      F.greatest("left_id", "right_id").alias("email_2"),
                      (F.lit(1.0) - F.col("_d") / F.col("_L")).alias("similarity")).distinct()
    return pairs


def similar_email_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of patron emails on one domain that are nearly identical."""
    p = read_table(spark, base, "patrons").select(email_key(F.col("email")).alias("email")) \
        .where(F.col("email").contains("@"))
    return similar_emails(p)


SIMILAR_EMAIL_PAIRS_SQL = f"""
WITH e AS (SELECT DISTINCT lower({_TRIM.format('email')}) AS email FROM patrons WHERE contains(email, '@')),
d AS (SELECT email, string_split(email, '@')[-1] AS dom FROM e)
SELECT a.email AS email_1, b.email AS email_2,
       1.0 - levenshtein(a.email, b.email) / greatest(length(a.email), length(b.email)) AS similarity
FROM d a JOIN d b ON a.dom = b.dom AND a.email < b.email
WHERE 10 * levenshtein(a.email, b.email) <= greatest(length(a.email), length(b.email))
"""


# ---------------------------------------------------------------- identity resolution

def resolve_identities(patrons: DataFrame) -> DataFrame:
    """Cluster patron records in (created_at, customer_id) order.

    A record joins the cluster of the first earlier record with its email,
    else with its phone, else of the earliest earlier record with a similar
    email on the same domain; otherwise it founds one.  Because a key stays
    bound to the first record carrying it, every record has one parent that
    is computed independently (email, phone and similarity are joins against
    per-key first records), which makes the clusters a forest whose roots
    come from pointer jumping.
    """
    r = patrons.select(
        "customer_id", "created_at", F.col("email").alias("raw_email"), F.col("phone").alias("raw_phone"),
        "first_name", "last_name",
        email_norm(F.col("email")).alias("e"), phone_norm(F.col("phone")).alias("p"))
    r = r.where(F.col("e").isNotNull() | F.col("p").isNotNull())
    r = r.withColumn("_o", F.struct("created_at", "customer_id"))
    first_e = r.where(F.col("e").isNotNull()).groupBy("e").agg(F.min("_o").alias("_eo"))
    first_p = r.where(F.col("p").isNotNull()).groupBy("p").agg(F.min("_o").alias("_po"))
    sim = similar_emails(first_e.select(F.col("e").alias("email")))
    # Only the first record with an email can need a similar one, so the earliest is found per email.
    first = [first_e.select(F.col("e").alias(f"email_{i}"), F.col("_eo").alias(f"_o{i}")) for i in (1, 2)]
    sim = sim.join(first[0], "email_1").join(first[1], "email_2")
    later = F.col("_o1") > F.col("_o2")
    sim_e = sim.groupBy(F.when(later, F.col("email_1")).otherwise(F.col("email_2")).alias("e")).agg(
        F.min(F.struct(F.least("_o1", "_o2").alias("_oo"), "similarity")).alias("_s"))
    x = r.join(first_e, "e", "left").join(first_p, "p", "left").join(sim_e, "e", "left")
    by_email = F.col("e").isNotNull() & (F.col("_eo") < F.col("_o"))
    by_phone = F.col("p").isNotNull() & (F.col("_po") < F.col("_o"))
    by_sim = F.col("_s").isNotNull()
    parent = (F.when(by_email, F.col("_eo.customer_id")).when(by_phone, F.col("_po.customer_id"))
              .when(by_sim, F.col("_s._oo.customer_id")))
    pct = F.floor(F.col("_s.similarity") * 100).cast("int").cast("string")
    x = x.select(
        "customer_id", "created_at", "raw_email", "raw_phone", "first_name", "last_name", "e", "p",
        parent.alias("parent"),
        F.when(by_email | by_phone, "high").when(by_sim, "low").otherwise("exact").alias("match_confidence"),
        F.when(by_email, "exact_email").when(by_phone, "exact_phone")
        .when(by_sim, F.concat(F.lit("fuzzy_email_"), pct)).otherwise("new_customer").alias("match_reason"))
    x = x.checkpoint()
    roots = forest_roots(x.select("customer_id", "parent"), node="customer_id", parent="parent")
    return x.join(roots, "customer_id").withColumnRenamed("root", "root_id")


def customer_master(resolved: DataFrame) -> DataFrame:
    """One row per cluster; primary contacts and first_seen from the founding record."""
    founders = resolved.where(F.col("customer_id") == F.col("root_id")).select(
        F.col("root_id").alias("customer_id"), F.col("e").alias("primary_email"),
        F.col("p").alias("primary_phone"),
        F.trim(F.concat_ws(" ", strip(F.col("first_name")), strip(F.col("last_name")))).alias("primary_name"),
        F.col("created_at").alias("first_seen"))
    span = resolved.groupBy(F.col("root_id").alias("customer_id")).agg(
        F.max("created_at").alias("last_seen"), F.count(F.lit(1)).alias("records"))
    return founders.join(span, "customer_id").select(
        "customer_id", "primary_email", "primary_phone", "primary_name", "first_seen", "last_seen",
        F.array(F.lit("patrons")).alias("sources"), "records")


def identifier_rows(resolved: DataFrame, master: DataFrame) -> DataFrame:
    m = master.select(F.col("customer_id").alias("root_id"), "primary_email", "primary_phone")
    j = resolved.join(m, "root_id")

    def rows(kind: str, raw: str, norm: str, primary: str) -> DataFrame:
        return j.where(F.col(norm).isNotNull()).select(
            F.col("root_id").alias("customer_id"), F.lit(kind).alias("identifier_type"),
            F.col(raw).alias("identifier_value"), F.col(norm).alias("normalized_value"),
            F.lit("patrons").alias("source"), F.col("customer_id").cast("string").alias("source_id"),
            "match_confidence", "match_reason", F.col("created_at").alias("added_date"),
            (F.col(norm) == F.col(primary)).alias("is_primary"))

    return rows("email", "raw_email", "e", "primary_email").unionByName(
        rows("phone", "raw_phone", "p", "primary_phone"))


def identity_resolution(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Resolve patron records into people; writes the customer master and identifiers."""
    resolved = resolve_identities(read_table(spark, base, "patrons")).checkpoint()
    master = customer_master(resolved)
    store(master, "customer_master", out)
    store(identifier_rows(resolved, master), "identifiers", out)
    return resolved.select("customer_id", "root_id", "match_confidence", "match_reason")


def customer_master_build(spark: SparkSession, base: str) -> DataFrame:
    """One master row per resolved person."""
    return customer_master(resolve_identities(read_table(spark, base, "patrons")))


IDENTITY_RESOLUTION_SQL = f"""
WITH RECURSIVE r AS (
  SELECT customer_id, created_at, {_EMAIL_SQL} AS e, {_PHONE_SQL} AS p FROM patrons),
k AS (SELECT *, row_number() OVER (ORDER BY created_at, customer_id) AS o FROM r WHERE e IS NOT NULL OR p IS NOT NULL),
fe AS (SELECT e, min(o) AS eo FROM k WHERE e IS NOT NULL GROUP BY e),
fp AS (SELECT p, min(o) AS po FROM k WHERE p IS NOT NULL GROUP BY p),
sim AS (SELECT a.e, b.eo AS oo,
               1.0 - levenshtein(a.e, b.e) / greatest(length(a.e), length(b.e)) AS s
        FROM fe a JOIN fe b ON a.e <> b.e AND string_split(a.e, '@')[-1] = string_split(b.e, '@')[-1]
        WHERE 10 * levenshtein(a.e, b.e) <= greatest(length(a.e), length(b.e))),
par AS (
  SELECT k.customer_id, k.o,
         CASE WHEN fe.eo < k.o THEN fe.eo WHEN fp.po < k.o THEN fp.po
              ELSE (SELECT min(oo) FROM sim WHERE sim.e = k.e AND sim.oo < k.o) END AS po_parent,
         CASE WHEN fe.eo < k.o THEN 'exact_email' WHEN fp.po < k.o THEN 'exact_phone'
              WHEN (SELECT min(oo) FROM sim WHERE sim.e = k.e AND sim.oo < k.o) IS NOT NULL
                THEN 'fuzzy_email_' || floor(100 * (SELECT arg_min(s, oo) FROM sim WHERE sim.e = k.e AND sim.oo < k.o))::INTEGER::VARCHAR
              ELSE 'new_customer' END AS reason
  FROM k LEFT JOIN fe ON fe.e = k.e LEFT JOIN fp ON fp.p = k.p),
walk(o, cur) AS (SELECT o, o FROM par UNION ALL SELECT w.o, p.po_parent FROM walk w JOIN par p ON p.o = w.cur WHERE p.po_parent IS NOT NULL),
root AS (SELECT o, min(cur) AS ro FROM walk GROUP BY o)
SELECT par.customer_id, rp.customer_id AS root_id,
       CASE WHEN par.reason LIKE 'exact_%' THEN 'high' WHEN par.reason LIKE 'fuzzy%' THEN 'low' ELSE 'exact' END AS match_confidence,
       par.reason AS match_reason
FROM par JOIN root USING (o) JOIN par rp ON rp.o = root.ro
"""


# ---------------------------------------------------------------- purchaser names

_NAME_SCORE_MIN = 80


def match_names(names: DataFrame, patrons: DataFrame) -> DataFrame:
    """Match free-text purchaser names to patrons, exactly, else fuzzily.

    Exact: first word = first name and the rest = last name, ignoring case.
    Fuzzy: round(100 * (1 - indel / (len a + len b))) >= 80 on lower-cased
    full names.  Fuzzy candidates come from lossless segment blocking (the
    score bound caps the indel distance at 0.41 of the longer name), so the
    pandas scorer only sees a bounded number of pairs per name.  The
    unmatched names are always the probing side, whichever string is
    longer, so the large patron side is only cut into segments.  Equal
    texts are compared once, however many people or purchases carry them.
    """
    n = names.select("purchaser_name").where(F.col("purchaser_name").isNotNull()).distinct()
    first_word = F.lower(F.substring_index(strip(F.col("purchaser_name")), " ", 1))
    rest = F.lower(strip(F.expr("substring(purchaser_name, instr(purchaser_name, ' ') + 1)")))
    has_rest = F.instr(strip(F.col("purchaser_name")), " ") > 0
    pk = patrons.select("customer_id", F.lower(strip(F.col("first_name"))).alias("_f"),
                        F.lower(strip(F.col("last_name"))).alias("_l"))
    exact = n.where(has_rest).select("purchaser_name", first_word.alias("_f"), rest.alias("_l")) \
        .join(pk, ["_f", "_l"]).groupBy("purchaser_name").agg(F.min("customer_id").alias("_exact"))

    full = F.lower(F.concat_ws(" ", strip(F.col("first_name")), strip(F.col("last_name"))))
    people = patrons.select(full.alias("text"), "customer_id").where(F.length("text") > 0) \
        .groupBy("text").agg(F.min("customer_id").alias("cid")).where(F.col("cid").isNotNull())
    pending = n.join(exact, "purchaser_name", "left_anti").select("purchaser_name", F.lower("purchaser_name").alias("a"))
    pat = people.select("text", F.lit(0).alias("blk"), F.length("text").alias("L"))
    probe = pending.select(F.col("a").alias("text"), F.lit(0).alias("blk"), F.length("a").alias("L")).distinct()
    k = lambda L: F.floor(L * 41 / 100).cast("int")
    part = lambda L: F.floor(L * 241 / 159).cast("int")
    c1 = candidate_pairs(probe, "text", "blk", "text", "L", k, part, index_df=pat)
    c2 = candidate_pairs_shorter(probe, pat, "text", "blk", "text", "L", k, part)
    cand = c1.unionByName(c2).distinct().select(F.col("left_id").alias("a"), F.col("right_id").alias("b"))
    total = F.length("a") + F.length("b")
    # Indel distance is at least the Levenshtein distance, so pairs whose
    # (JVM-side, early-exit) Levenshtein distance already breaks the score
    # bound 200 * d <= 41 * total never reach the Python scorer.
    cand = cand.where(F.lit(200) * F.levenshtein("a", "b") <= F.lit(41) * total)
    scored = cand.withColumn("_d", indel_distance(F.col("a"), F.col("b"))) \
        .withColumn("score", F.bround(F.lit(100.0) * (1 - F.col("_d") / total), 0).cast("int")) \
        .where(F.col("score") >= _NAME_SCORE_MIN)
    best = scored.join(people.withColumnRenamed("text", "b"), "b").groupBy("a").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), "cid")).alias("_b"))
    best = pending.join(best, "a").select("purchaser_name", F.col("_b.cid").alias("_fuzzy"), (-F.col("_b.neg")).alias("_score"))
    out = n.join(exact, "purchaser_name", "left").join(best, "purchaser_name", "left")
    return out.select(
        "purchaser_name", F.coalesce("_exact", "_fuzzy").alias("purchaser_customer_id"),
        F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_fuzzy").isNotNull(), "fuzzy")
        .otherwise("no_match").alias("match_method"),
        F.when(F.col("_exact").isNotNull(), F.lit(100)).otherwise(F.col("_score")).cast("int")
        .alias("match_confidence"))


def stored_name_matches(names: DataFrame, patrons: DataFrame, root: str) -> DataFrame:
    """What :func:`match_names` gives, kept from run to run.

    New names meet all patrons, but names matched before meet new patrons
    only.  Once a patron is gone or has another name, everything is matched again.
    """
    spark = names.sparkSession
    wanted = names.select("purchaser_name").where("purchaser_name is not null").distinct()
    people = patrons.select("customer_id", "first_name", "last_name").distinct()
    known, met = read_current(spark, root, "purchaser_matches"), read_current(spark, root, "purchaser_matches_patrons")
    if known is None or met is None or not met.subtract(people).isEmpty():
        known = store(match_names(wanted, people), "purchaser_matches", root)
        store(people, "purchaser_matches_patrons", root)
        return known
    new_names, new_people = wanted.join(known, "purchaser_name", "left_anti").checkpoint(), people.subtract(met).checkpoint()
    found = [known]
    if not new_names.isEmpty():
        found.append(match_names(new_names, people))
    if not new_people.isEmpty():
        found.append(match_names(known, new_people))
    if len(found) > 1:
        order = F.struct(F.array_position(F.array(*map(F.lit, ("exact", "fuzzy", "no_match"))), F.col("match_method")).alias("method"),
                         (-F.col("match_confidence")).alias("score"), "purchaser_customer_id", "match_method", "match_confidence")
        best = reduce(DataFrame.unionByName, found).groupBy("purchaser_name").agg(F.min(order).alias("best"))
        known = store(best.select("purchaser_name", "best.purchaser_customer_id", "best.match_method", "best.match_confidence"),
                      "purchaser_matches", root)
        store(people, "purchaser_matches_patrons", root)
    return known.join(wanted, "purchaser_name", "left_semi")


def purchaser_name_match(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each parsed pass purchaser name matched to a patron, exactly or fuzzily."""
    t = parse_transfers(checkins(read_table(spark, base, "visits"), *TRANSFER_COLUMNS))
    return stored_name_matches(t, read_table(spark, base, "patrons"), out or warehouse(spark, base))


# ---------------------------------------------------------------- relations and parents

def declared_parents(relations: DataFrame) -> DataFrame:
    """Parent and child ids from declared CHI and PRE relations, self-links dropped."""
    chi = relations.where(F.col("relationship") == "CHI").select(
        F.col("customer_id").alias("parent_id"), F.col("related_customer_id").alias("child_id"))
    pre = relations.where(F.col("relationship") == "PRE").select(
        F.col("related_customer_id").alias("parent_id"), F.col("customer_id").alias("child_id"))
    links = chi.unionByName(pre).where(
        F.col("parent_id").isNotNull() & F.col("child_id").isNotNull() & (F.col("parent_id") != F.col("child_id")))
    return links.distinct()


def inherit_parent_contact(patrons: DataFrame, relations: DataFrame) -> DataFrame:
    """Missing email and phone filled, separately, from the parent with the smallest id having one."""
    links = declared_parents(relations)
    par = patrons.select(F.col("customer_id").alias("parent_id"),
                         F.when(~is_missing_contact(F.col("email")), F.col("email")).alias("_pe"),
                         F.when(~is_missing_contact(F.col("phone")), F.col("phone")).alias("_pp"))
    cand = links.join(par, "parent_id").groupBy(F.col("child_id").alias("customer_id")).agg(
        F.min_by("_pe", F.when(F.col("_pe").isNotNull(), F.col("parent_id"))).alias("_pe"),
        F.min_by("_pp", F.when(F.col("_pp").isNotNull(), F.col("parent_id"))).alias("_pp"))
    p = patrons.select("customer_id", "email", "phone").join(cand, "customer_id", "left")
    own_e = ~is_missing_contact(F.col("email"))
    own_p = ~is_missing_contact(F.col("phone"))
    return p.select(
        "customer_id",
        F.when(own_e, F.col("email")).otherwise(F.col("_pe")).alias("email"),
        F.when(own_p, F.col("phone")).otherwise(F.col("_pp")).alias("phone"),
        (~own_e & F.col("_pe").isNotNull()).alias("email_inherited"),
        (~own_p & F.col("_pp").isNotNull()).alias("phone_inherited"))


def parent_contact_inherit(spark: SparkSession, base: str) -> DataFrame:
    """Every patron with email and phone, missing ones taken from a declared parent."""
    return inherit_parent_contact(read_table(spark, base, "patrons"), read_table(spark, base, "relationships"))


_MISSING = "({0} IS NULL OR lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g')) IN ('', 'nan', 'none'))"

PARENT_CONTACT_INHERIT_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM (
             SELECT customer_id AS par, related_customer_id AS ch FROM relationships WHERE relationship = 'CHI'
             UNION ALL SELECT related_customer_id, customer_id FROM relationships WHERE relationship = 'PRE') WHERE par <> ch),
pe AS (SELECT l.ch, arg_min(p.email, p.customer_id) AS e FROM l JOIN patrons p ON p.customer_id = l.par
       WHERE NOT {_MISSING.format('p.email')} GROUP BY l.ch),
pp AS (SELECT l.ch, arg_min(p.phone, p.customer_id) AS ph FROM l JOIN patrons p ON p.customer_id = l.par
       WHERE NOT {_MISSING.format('p.phone')} GROUP BY l.ch)
SELECT c.customer_id,
       CASE WHEN NOT {_MISSING.format('c.email')} THEN c.email ELSE pe.e END AS email,
       CASE WHEN NOT {_MISSING.format('c.phone')} THEN c.phone ELSE pp.ph END AS phone,
       {_MISSING.format('c.email')} AND pe.e IS NOT NULL AS email_inherited,
       {_MISSING.format('c.phone')} AND pp.ph IS NOT NULL AS phone_inherited
FROM patrons c LEFT JOIN pe ON pe.ch = c.customer_id LEFT JOIN pp ON pp.ch = c.customer_id
"""


def relations_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Declared relations, one row per (customer, related customer, relationship)."""
    r = read_table(spark, base, "relationships").where(
        F.col("customer_id").isNotNull() & F.col("related_customer_id").isNotNull())
    return r.groupBy("customer_id", "related_customer_id", "relationship").agg(
        F.min("created_at").alias("created_at"))


RELATIONS_INGEST_SQL = """
SELECT customer_id, related_customer_id, relationship, min(created_at) AS created_at FROM relationships
WHERE customer_id IS NOT NULL AND related_customer_id IS NOT NULL GROUP BY ALL
"""
