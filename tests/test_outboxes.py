"""Store tags, mailing events and party reminders on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from belay.plans.marketing import email_events_build
from belay.plans.parties import reminder_history, reminder_outbox, sent_reminders
from belay.plans.storefront import compare_tags, sync_tags
from belay.sources.parts import list_parts, read_parts
from belay.sources.sinks import read_current, read_log
from belay.sources.tables import SCHEMAS

NOW = dt.datetime(2025, 6, 30, 12)


def table(spark, name, rows):
    """Rows of a landed table; columns that are not given are null."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def landed(spark, path, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def flag(n, customer, kind, days, event="flag_set"):
    return {"event_id": n, "customer_id": customer, "flag_type": kind, "event_type": event, "event_time": NOW - dt.timedelta(days=days)}


def test_tags_follow_live_flags(spark, tmp_path):
    patrons = table(spark, "patrons", [
        {"customer_id": 1, "email": " ANN@example.com "}, {"customer_id": 2, "phone": "(555) 111-2222.0"}, {"customer_id": 3, "email": " "},
        {"customer_id": 4}, {"customer_id": 5, "email": "new@example.com"}, {"customer_id": 6, "email": "old@example.com"}])
    relations = table(spark, "relationships", [{"customer_id": 1, "related_customer_id": 3, "relationship": "CHI"}])
    accounts = spark.createDataFrame(
        [(90, "ann@example.com", None, ["winback"]), (91, "ann@example.com", None, []), (92, "other", "+1 555 111 2222", []),
         (93, "old@example.com", None, ["winback", "winback-child", "trial"])], "store_customer_id bigint, email string, phone string, tags array<string>")
    events = table(spark, "flag_events", [
        flag(1, 1, "winback", 1), flag(2, 1, "first_offer", 14), flag(3, 2, "winback", 0), flag(4, 3, "winback", 2), flag(5, 4, "winback", 2),
        flag(6, 5, "winback", 3), flag(7, 5, "first_offer", 15), flag(8, 6, "winback", 40), flag(9, 6, "winback", 39, "flag_synced"),
        flag(10, 6, "trial", 40), flag(11, 6, "late", -1)])
    changes = sync_tags(accounts, events, patrons, relations, NOW, str(tmp_path))
    assert sorted(map(tuple, changes.collect())) == [
        (1, "first-offer", "add", 90), (2, "winback", "add", 92), (3, "winback-child", "add", 90), (5, "winback", "create", None),
        (6, "winback", "remove", 93)]
    queued = read_current(spark, str(tmp_path), "storefront_tags").where("customer_id = 3").collect()
    assert sorted(r["tag"] for r in queued) == ["winback-child", "winback-child-sent"]
    assert read_log(spark, str(tmp_path), "storefront_syncs").count() == 4
    assert [r["customer_id"] for r in read_current(spark, str(tmp_path), "storefront_unreachable").collect()] == [4]

    # Once the store has the tags, nothing is left to do for those customers.
    tagged = accounts.selectExpr("store_customer_id", "email", "phone", "array('winback', 'winback-child', 'first-offer') as tags")
    again = compare_tags(tagged, events, patrons, relations, NOW).where("action is not null").collect()
    assert sorted((r["customer_id"], r["action"]) for r in again) == [(5, "create"), (6, "remove")]


def test_mailings_enter_the_timeline_once(spark, tmp_path):
    to = [{"email_address": a, "status": "sent", "activity": None} for a in ("ann@example.com", " ANN@example.com", None, "", "nobody@example.com")]
    mails = [{"campaign_id": i, "campaign_title": "t", "status": "sent", "send_time": NOW if i < 3 else None, "recipients": to} for i in (1, 2, 3)]
    patrons = [{"customer_id": 7, "email": "Ann@Example.com"}, {"customer_id": 9, "email": "ann@example.com"}]
    base, out = landed(spark, tmp_path / "in", mail_campaigns=mails, patrons=patrons), str(tmp_path / "out")
    for _ in range(2):
        events = email_events_build(spark, base, out).collect()
        assert sorted((r["campaign_id"], r["customer_id"], r["has_offer"]) for r in events) == [(1, 7, False), (2, 7, False)]
        assert read_parts(spark, out, "timeline").count() == 2
    assert {r["recipients"] for r in read_current(spark, out, "email_recipients_unmatched").collect()} == {1}


def test_reminders_go_out_once(spark, tmp_path):
    day = dt.date(2025, 6, 7)
    parties = [{"party_id": "p", "child_name": "Kim", "party_date": "June 14, 2025"}]
    reply = {"party_id": "p", "guest_name": "Lee Ray", "attending": " YES", "email": "lee@example.com", "phone": "555-111-2222", "responded_at": NOW - dt.timedelta(days=60)}
    base = landed(spark, tmp_path / "in", parties=parties, party_rsvps=[reply | {"rsvp_id": "b"}, reply | {"rsvp_id": "a"}])
    out = str(tmp_path / "out")
    assert sorted((r["rsvp_id"], r["channel"]) for r in reminder_outbox(spark, base, day, out).collect()) == [("a", "email"), ("a", "sms")]
    assert reminder_outbox(spark, base, day, out).collect() == []
    assert reminder_outbox(spark, base, day + dt.timedelta(days=1), out).collect() == []
    assert reminder_history(sent_reminders(spark, out)).collect()[0][:3] == ("p", 2, day)
    assert list(list_parts(spark, out, "sent_reminders")) == ["2025-06"]
