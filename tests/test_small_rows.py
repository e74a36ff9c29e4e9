"""Jobs on small rows made up for the test, with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from belay.plans import accounting, identity, marketing, memberships, pages, visits
from belay.plans.identity import match_names
from belay.sources.tables import SCHEMAS


def land(spark, folder, **tables) -> str:
    """Write made-up landed tables and return their folder."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_page_text_and_links(spark, tmp_path):
    html = """<!DOCTYPE html><title>T &amp;amp; x</title><!-- <a href="no">no</a> --><STYLE>p{}</STYLE>
      <p>One<b>two</b>&nbsp;  three &lt;i&gt;</p><script>"</p>"; a<b</script >
      <a title="a > b" HREF='/x?a=1&amp;b=2'>Go <i>on</i></a> <a name="n">none</a> <a href=/bare>open
      <a href="mailto:a@b.test">mail</a><a href="/u">UNSUBscribe</a><a href="/e"></a><a data-href="q">q</a>
      5 < 6 <a href="/last">end<script>never closed"""
    got = {r.page_id: r for r in pages.page_content(
        spark, land(spark, tmp_path, pages=[(1, "u", html), (2, "u", None), (3, "u", "")])).collect()}
    assert got[1].text == "T &amp; x Onetwo three <i> Go on none open mailUNSUBscribeq 5 < 6 end"
    assert [(x.text, x.href) for x in got[1].links] == [("Go on", "/x?a=1&b=2"), ("open", "/bare"), ("end", "/last")]
    assert (got[2].text, got[2].links, got[3].text) == ("", [], "")


def test_purchaser_names(spark):
    patrons = spark.createDataFrame([(5, "Maria", "Lopez"), (3, "maria", " LOPEZ"), (8, "Jonathan", "Smithe")],
                                    "customer_id bigint, first_name string, last_name string")
    names = spark.createDataFrame([("Maria Lopez",), ("Jonathan Smith",), ("Zed Q",)], "purchaser_name string")
    got = {r.purchaser_name: (r.purchaser_customer_id, r.match_method, r.match_confidence)
           for r in match_names(names, patrons).collect()}
    assert got == {"Maria Lopez": (3, "exact", 100), "Jonathan Smith": (8, "fuzzy", 97), "Zed Q": (None, "no_match", None)}


def test_purchaser_names_are_matched_anew_only_where_needed(spark, tmp_path, monkeypatch):
    def patrons(*rows):
        return spark.createDataFrame(rows, "customer_id bigint, first_name string, last_name string")

    def names(*rows):
        return spark.createDataFrame([(r,) for r in rows], "purchaser_name string")

    asked = []
    monkeypatch.setattr(identity, "match_names", lambda n, p: asked.append((n.count(), p.count())) or match_names(n, p))
    first, more = [(5, "Maria", "Lopez"), (8, "Jonathan", "Smithe")], [(4, "maria", "lopez"), (9, "Jonathan", "Smith")]
    runs = [(names("Maria Lopez", "Jonathan Smith"), patrons(*first)), (names("Maria Lopez", "Jonathan Smith"), patrons(*first)),
            (names("Maria Lopez", "Jonathan Smith", "Zed Q"), patrons(*first, *more)), (names("Zed Q"), patrons((1, "Zed", "Qu"), *first))]
    for n, p in runs:
        got = identity.stored_name_matches(n, p, str(tmp_path))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, match_names(n, p).collect()))
    assert asked == [(2, 2), (1, 4), (2, 2), (1, 3)]


def test_flag_activity_counts_days_and_parties(spark, tmp_path):
    noon = dt.datetime(2025, 6, 30, 12)
    events = [(1, 1, "flag_set", "winback", noon), (2, 1, "flag_set", "winback", noon), (3, 1, "flag_synced", "other", noon),
              (4, 1, "flag_set", "old", dt.datetime(2020, 1, 1))]
    parties = [("p", None, None, None, "Monday, July 7, 2025 at 2:00 PM", None, noon), ("q", None, None, None, "TBD", None, noon)]
    base = land(spark, tmp_path, flag_events=events, parties=parties)
    got = {(r.day, r.flag_type): (r.flags_set, r.parties_ahead)
           for r in marketing.flag_activity(spark, base, dt.date(2025, 6, 30), days=2).collect()}
    a, b = dt.date(2025, 6, 29), dt.date(2025, 6, 30)
    assert got == {(a, "winback"): (0, 0), (a, "old"): (0, 0), (b, "winback"): (2, 1), (b, "old"): (0, 1)}


def test_ad_costs_and_expenses(spark, tmp_path):
    day, money = dt.date(2025, 6, 1), Decimal
    ads = [(day, 1, 1, 9, 9, money("10.00"), [("lead", 2), ("omni_purchase", 5)]), (day, 2, 1, 9, 9, money("6.00"), None)]
    books = [(1, day, "expense", money("5.00"), " Rent ", "v", "card", None, None),
             (2, day, "expense", money("-1.00"), "rent", None, "card", None, None),
             (3, day, "expense", money("2.00"), None, None, None, None, None), (4, day, "charge", money("9"), None, None, None, "c", None)]
    base = land(spark, tmp_path, ad_insights=ads, book_entries=books)
    costs = {r.action: (r.actions, r.cost_per_action) for r in marketing.ad_cost_per_action(spark, base).collect()}
    assert costs == {"lead": (2, 8.0), "purchase": (0, None), "link_click": (0, None), "add_to_cart": (0, None)}
    spent = {r.expense_group: (r.amount, r.entries) for r in accounting.expense_summary(spark, base).collect()}
    assert spent == {"Premises": (money("4.00"), 2), "Unassigned": (money("2.00"), 1)}


def contract(membership: int, name: str, people: list[tuple[int, str, str]], amount: str = "50.00",
             start: dt.date = dt.date(2025, 1, 10), end: dt.date | None = None) -> tuple:
    """A made-up active contract of ``people``: (customer_id, first name, last name)."""
    listed = [(i, i, first, last, dt.date(1990, 1, 1)) for i, first, last in people]
    return (membership, 1, people[0][0], name, start, end, "ACT", "MON", Decimal(amount), None, [], listed)


def test_team_members_meet_plans_by_equal_then_contained_first_names(spark, tmp_path):
    base = land(spark, tmp_path, contracts=[
        contract(1, "Rec Team Dues", [(1, "Jo", "Reed")]), contract(2, "Rec Team Dues", [(2, "A", "Reed")]),
        contract(3, "Rec Team Dues", [(3, "Kim", "Stone")]), contract(4, "Rec Team Dues", [(4, "Ann", "Reed")]),
        contract(10, "Solo Monthly", [(10, "Mary Jo", "reed ")]), contract(11, "Solo Monthly", [(11, "Jo", "Reed")]),
        contract(12, "Solo Monthly", [(12, "Dana", "Reed")]), contract(13, "Solo Monthly", [(13, "Kim", "Reed")])])
    got = {r.team_membership_id: (r.climbing_membership_id, r.matched_by_contains)
           for r in memberships.team_reconciliation(spark, base).collect()}
    assert got == {1: (11, False), 2: (10, True), 3: (None, None), 4: (None, None)}


def test_solo_plans_of_several_people_count_the_visits_while_they_ran(spark, tmp_path):
    def visit(i: int, customer: int, when: dt.datetime) -> tuple:
        row = {"checkin_id": i, "customer_id": customer, "checkin_datetime": when, "location_name": "North", "ingested_at": when}
        return tuple(row.get(c.split()[0]) for c in SCHEMAS["visits"].split(", "))

    first, last = dt.datetime(2025, 1, 10, 0, 5), dt.datetime(2025, 2, 1, 23, 55)
    base = land(spark, tmp_path, contracts=[
        contract(1, "Solo Monthly", [(1, "Jo", "Reed"), (2, "Kim", "Reed")], end=dt.date(2025, 2, 1)),
        contract(2, "Solo Monthly", [(3, "Ann", "Stone")])], visits=[
        visit(1, 1, first), visit(2, 1, first + dt.timedelta(hours=9)), visit(3, 2, last), visit(3, 2, last),
        visit(4, 1, dt.datetime(2025, 1, 9, 23, 59)), visit(5, 2, dt.datetime(2025, 2, 2)), visit(6, 3, first)])
    (row,) = visits.shared_entitlements(spark, base).collect()
    assert (row.kind, row.entitlement, row.users, row.uses, row.first_use, row.last_use) == ("solo plan", "1", 2, 3, first, last)
