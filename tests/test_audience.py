"""Audience run pieces on small built rows: merge and expiry, cooldowns, experiments, state diffs, exports."""

from __future__ import annotations

import datetime as dt
import hashlib

from belay.plans.audience import (_groups, apply_cooldown, audience_run, audit_entries, diff_flag_state, enroll_experiments,
                                  export_audience, export_tags, flag_state_diff, live_flags, merge_and_expire)

FLAG_SCHEMA = "customer_id bigint, flag_type string, triggered_date timestamp, priority string, flag_data string"
AS_OF = dt.datetime(2025, 6, 30)


def test_merge_keeps_newest_and_expires_old_but_persistent(spark):
    old = spark.createDataFrame([
        (1, "winback", dt.datetime(2025, 6, 1), "high", None, dt.datetime(2025, 6, 1)),
        (2, "active_membership", dt.datetime(2025, 1, 1), "low", None, dt.datetime(2025, 1, 1)),
        (3, "trial_purchase", dt.datetime(2025, 6, 20), "medium", None, dt.datetime(2025, 6, 20)),
    ], FLAG_SCHEMA + ", added_at timestamp")
    new = spark.createDataFrame([(3, "trial_purchase", dt.datetime(2025, 6, 29), "medium", '{"x":1}')], FLAG_SCHEMA)
    got = {(r.customer_id, r.flag_type): r for r in merge_and_expire(old, new, AS_OF).collect()}
    assert set(got) == {(2, "active_membership"), (3, "trial_purchase")}
    assert got[(3, "trial_purchase")].flag_data == '{"x":1}'


def test_cooldown_drops_recent_flag_sets_only(spark):
    flags = spark.createDataFrame([(1, "winback", AS_OF, "high", None), (2, "winback", AS_OF, "high", None),
                                   (3, "trial_purchase", AS_OF, "medium", None)], FLAG_SCHEMA)
    history = spark.createDataFrame([
        (1, "flag_set", "winback", dt.datetime(2025, 3, 1)),         # within 180 days
        (2, "flag_set", "winback", dt.datetime(2024, 1, 1)),         # long ago
        (3, "flag_set", "trial_purchase", dt.datetime(2025, 6, 1)),  # beyond 14 days
    ], "customer_id bigint, event_type string, flag_type string, event_date timestamp")
    got = sorted(r.customer_id for r in apply_cooldown(flags, history, AS_OF).collect())
    assert got == [2, 3]


def test_party_cooldown_is_per_party(spark):
    flags = spark.createDataFrame([(1, "party_host_7d", AS_OF, "high", '{"party_id":"a"}'), (1, "party_host_7d", AS_OF, "high", '{"party_id":"b"}')],
                                  FLAG_SCHEMA)
    history = spark.createDataFrame([(1, "flag_set", "party_host_7d", dt.datetime(2025, 6, 29), '{"party_id":"a"}')],
                                    "customer_id bigint, event_type string, flag_type string, event_date timestamp, flag_data string")
    assert [r.flag_data for r in apply_cooldown(flags, history, AS_OF).collect()] == ['{"party_id":"b"}']


def test_audit_finds_entries_in_the_wrong_group(spark):
    patrons = spark.createDataFrame([(i, f"p{i}@example.com", None) for i in range(40)], "customer_id bigint, email string, phone string")
    groups = {r.customer_id: r.ab_group for r in _groups(patrons).collect()}
    assert set(groups.values()) == {"A", "B"}
    kind = {"A": "first_visit_offer", "B": "second_visit_offer"}
    wrong = {3, 4}
    rows = [(i, "day_pass_offer", "AB"[(g == "A") == (i in wrong)], kind["AB"[(g == "A") == (i in wrong)]]) for i, g in groups.items()]
    rows.append((99, "day_pass_offer", "A", "second_visit_offer"))  # a customer who is no patron any more
    audit = audit_entries(spark.createDataFrame(rows, "customer_id bigint, experiment string, ab_group string, flag_type string"), patrons).collect()
    assert sum(r.entrants for r in audit) == 41
    assert (sum(r.mismatched for r in audit), sum(r.contradicting for r in audit)) == (2, 1)


def test_flags_of_earlier_days_stay_in_exports_and_tags(spark, small_dir, tmp_path):
    out, later = str(tmp_path), AS_OF + dt.timedelta(days=5)
    first = {(r.customer_id, r.flag_type) for r in audience_run(spark, small_dir, AS_OF, out=out).collect()}
    flag_state_diff(spark, small_dir, AS_OF, out=out)
    held = {(r.customer_id, r.flag_type) for r in live_flags(spark, small_dir, later, out).collect()}
    old = {f for f in first if f[1] != "active_membership"}
    assert old and old <= held
    cleared = {(r.customer_id, r.tag) for r in flag_state_diff(spark, small_dir, later, out=out).where("action = 'clear'").collect()}
    assert not cleared & {(c, t.replace("_", "-")) for c, t in old}
    # An earlier day can still be read as it was.
    assert {(r.customer_id, r.flag_type) for r in live_flags(spark, small_dir, AS_OF, out).collect()} == first


def test_first_experiment_entry_stands(spark):
    entries = spark.createDataFrame([(1, "day_pass_offer", "A", "first_visit_offer", dt.datetime(2025, 1, 1))],
                                    "customer_id bigint, experiment string, ab_group string, flag_type string, "
                                    "entered_at timestamp")
    flags = spark.createDataFrame([
        (1, "second_visit_offer", AS_OF, "high", '{"ab_group":"B"}'),
        (2, "second_visit_offer", AS_OF, "high", '{"ab_group":"B"}'),
        (3, "winback", AS_OF, "high", None),
    ], FLAG_SCHEMA)
    got = {r.customer_id: (r.ab_group, r.entered_at) for r in enroll_experiments(entries, flags, AS_OF).collect()}
    assert got == {1: ("A", dt.datetime(2025, 1, 1)), 2: ("B", AS_OF)}


def test_diff_sets_and_clears(spark):
    desired = spark.createDataFrame([(1, "winback"), (2, "trial-purchase")], "customer_id bigint, tag string")
    current = spark.createDataFrame([(1, "winback"), (3, "winback")], "customer_id bigint, tag string")
    got = sorted((r.customer_id, r.tag, r.action) for r in diff_flag_state(desired, current, AS_OF).collect())
    assert got == [(2, "trial-purchase", "set"), (3, "winback", "clear")]


def test_exports_key_by_email(spark):
    # Made-up patrons for the test.
    patrons = spark.createDataFrame([
        (1, " Ana@Example.com ", None, "Ana", "Lee"),
        (2, "ana@example.com", "555-000-1111", "Ana", "Lee"),
        (3, None, "nan", "No", "Contact"),
    ], "customer_id bigint, email string, phone string, first_name string, last_name string")
    flags = spark.createDataFrame([
        (1, "first_visit_offer", dt.datetime(2025, 6, 1), "high", None),
        (2, "first_visit_offer", dt.datetime(2025, 6, 5), "high", None),
        (3, "winback", AS_OF, "high", None),
    ], FLAG_SCHEMA)
    rows = export_audience(flags, patrons).collect()
    assert [(r.email, r.customer_id) for r in rows] == [("ana@example.com", 1)]
    tags = {(r.subscriber_hash, r.tag) for r in export_tags(flags, patrons).collect()}
    h = hashlib.md5(b"ana@example.com").hexdigest()
    assert tags == {(h, "first-visit-offer"), (h, "first-visit-offer-sent")}


def test_custom_rules_match_brute_force(spark):
    from belay.plans.audience import EXAMPLE_RULES, run_custom_rules

    d = dt.datetime
    rows = [(1, d(2025, 1, 1), "checkin"), (1, d(2025, 6, 28), "checkin"),        # back after 178 days
            (2, d(2025, 6, 1), "checkin"), (2, d(2025, 6, 29), "checkin"),         # gap of 28 days
            (3, d(2025, 2, 1), "checkin"), (3, d(2025, 6, 29), "checkin"), (3, d(2025, 6, 29), "checkin"),
            (4, d(2025, 7, 5), "checkin"), (4, d(2024, 1, 1), "checkin")]          # latest after as_of
    rows += [(5, d(2025, 6, 1) + dt.timedelta(days=k), "checkin") for k in range(9)]
    rows += [(6, d(2025, 6, 1) + dt.timedelta(days=k), "checkin") for k in range(9)]
    rows += [(6, d(2024, 3, 1), "membership_started")]
    events = spark.createDataFrame(rows, "customer_id bigint, event_date timestamp, event_type string")
    got = {(r.customer_id, r.flag_type) for r in run_custom_rules(events, EXAMPLE_RULES, AS_OF).collect()}

    def brute():
        out = set()
        by = {}
        for c, t, kind in rows:
            if t <= AS_OF:
                by.setdefault(c, []).append((t, kind))
        for c, ev in by.items():
            visits = sorted(t for t, k in ev if k == "checkin")
            starts = [t for t, k in ev if k == "membership_started"]
            recent = [t for t in visits if t >= AS_OF - dt.timedelta(days=60)]
            if len(recent) >= 8 and not starts:
                out.add((c, "regular_without_plan"))
            if visits and visits[-1] >= AS_OF - dt.timedelta(days=7):
                earlier = [t for t in visits if t < visits[-1]]
                if earlier and (visits[-1].date() - earlier[-1].date()).days >= 90:
                    out.add((c, "back_after_gap"))
        return out

    assert got == brute()


def test_audience_run_twice_is_idempotent_and_cooldown_applies_next_day(spark, small_dir):
    import tempfile

    from belay.sources.sinks import read_log

    out = tempfile.mkdtemp(prefix="belay-audience-test-")
    first = sorted(tuple(r) for r in audience_run(spark, small_dir, AS_OF, out=out)
                   .select("customer_id", "flag_type").collect())
    again = sorted(tuple(r) for r in audience_run(spark, small_dir, AS_OF, out=out)
                   .select("customer_id", "flag_type").collect())
    assert first == again
    log = read_log(spark, out, "flag_events")
    assert log.count() == log.select("customer_id", "flag_type", "run_date").distinct().count()
    # The next day, cooled-down flags are not set again.
    audience_run(spark, small_dir, AS_OF + dt.timedelta(days=1), out=out)
    day2 = read_log(spark, out, "flag_events").where("run_date = '2025-07-01'")
    repeated = day2.join(log.where("run_date = '2025-06-30'"), ["customer_id", "flag_type"]) \
        .where("flag_type <> 'active_membership'")
    assert repeated.count() == 0


def test_flag_state_diff_reruns_a_day_against_the_same_earlier_state(spark, small_dir):
    import tempfile

    out = tempfile.mkdtemp(prefix="belay-diff-test-")
    first = sorted(tuple(r) for r in flag_state_diff(spark, small_dir, AS_OF, out=out).collect())
    again = sorted(tuple(r) for r in flag_state_diff(spark, small_dir, AS_OF, out=out).collect())
    assert first == again
    # Against an empty synced state every desired tag is set and nothing is cleared.
    nxt = flag_state_diff(spark, small_dir, AS_OF, out=out,
                          current=spark.createDataFrame([], "customer_id bigint, tag string"))
    assert {r.action for r in nxt.collect()} <= {"set"}


def test_offer_rules_shuffle_the_deliveries_of_visits_once(spark, small_dir):
    from belay.plans.audience import returned_after_offer_flag

    flags = returned_after_offer_flag(spark, small_dir)
    flags.collect()
    plan = flags._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(checkin_id" in line]
    assert len([line for line in shuffles if "ReusedExchange" not in line]) == 1 < len(shuffles)
