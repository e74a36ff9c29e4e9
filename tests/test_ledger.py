"""Ledger labels, the spread of unlinked refunds and the date-range merge on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from belay.operators.spread import spread_by_share
from belay.plans.ledger import label_rows, merge_date_range


def _spread_brute(items, shares):
    """Item i of n (ordered) takes the first category, alphabetically, whose cumulative share exceeds i / n."""
    cats = sorted((c, w) for c, w in shares if w > 0)
    total = sum(w for _, w in cats)
    out = {}
    n = len(items)
    for i, item in enumerate(items):
        cum = Decimal(0)
        for c, w in cats:
            cum += w
            if Decimal(i) * total < cum * n:
                out[item] = c
                break
    return out


def test_spread_matches_brute_force(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=d % 5) for d in range(37)]
    rows = [(f"r{k:03d}", days[k]) for k in range(37)]
    items = spark.createDataFrame(rows, "refund_id string, refund_date date")
    shares_rows = [("Retail", Decimal("3")), ("Day Pass", Decimal("5")), ("Team", Decimal("0")), ("Event", Decimal("1"))]
    shares = spark.createDataFrame(shares_rows, "category string, weight decimal(18,2)")
    got = {r.refund_id: r.category for r in
           spread_by_share(items, "refund_id", "refund_date", shares, "category", "weight", buckets=3).collect()}
    # The same order the operator uses: day, then hash bucket of the id, then id.
    ordered = spark.createDataFrame(rows, "refund_id string, refund_date date") \
        .selectExpr("refund_id", "refund_date", "pmod(xxhash64(refund_id), 3) AS b") \
        .orderBy("refund_date", "b", "refund_id").collect()
    expected = _spread_brute([r.refund_id for r in ordered], shares_rows)
    assert got == expected
    assert set(got.values()) == {"Day Pass", "Retail", "Event"}


def test_spread_without_weights_keeps_items(spark):
    items = spark.createDataFrame([("a", dt.date(2025, 1, 1))], "refund_id string, refund_date date")
    shares = spark.createDataFrame([], "category string, weight decimal(18,2)")
    got = spread_by_share(items, "refund_id", "refund_date", shares, "category", "weight").collect()
    assert [(r.refund_id, r.category) for r in got] == [("a", None)]


def test_labels(spark):
    rows = [
        ("Youth Day Pass + Gear Upgrade", "Ana Lee", "Day Pass", Decimal("30.00"), 2),
        ("Adult 14 and up day pass", None, "Day Pass", Decimal("20.00"), None),
        ("Summer Camp Session 3 - week", "X", "Programming", Decimal("300.00"), None),
        ("Spring Clinic: Intro to Lead!", "X", "Programming", Decimal("40.00"), None),
        ("HYROX CLASS drop in", "X", "Programming", Decimal("25.00"), None),
        ("Solo Monthly + Fitness renewal payment", "X", "Membership Renewal", Decimal("95.00"), None),
        ("Chalk bag", "  Bea  Ray Quill Stone Extra ", "Retail", Decimal("12.00"), None),
        (None, None, "Retail", Decimal("1.00"), None),
    ]
    df = spark.createDataFrame(rows, "description string, name string, revenue_category string, "
                                     "total_amount decimal(18,2), quantity int")
    got = [r.asDict() for r in label_rows(df).collect()]
    by_desc = {r["description"]: r for r in got}
    assert by_desc["Youth Day Pass + Gear Upgrade"]["sub_category"] == "youth gear upgrade"
    assert by_desc["Youth Day Pass + Gear Upgrade"]["day_pass_count"] == 2
    assert by_desc["Adult 14 and up day pass"]["sub_category"] == "adult"
    assert by_desc["Adult 14 and up day pass"]["day_pass_count"] == 1
    assert by_desc["Summer Camp Session 3 - week"]["sub_category"] == "camps"
    assert by_desc["Summer Camp Session 3 - week"]["sub_category_detail"] == "Summer Camp Session 3"
    assert by_desc["Spring Clinic: Intro to Lead!"]["sub_category"] == "intro to lead"
    assert by_desc["HYROX CLASS drop in"]["sub_category"] == "fitness"
    assert by_desc["HYROX CLASS drop in"]["fitness_amount"] == Decimal("25.00")
    renewal = by_desc["Solo Monthly + Fitness renewal payment"]
    assert (renewal["membership_size"], renewal["membership_freq"]) == ("Solo", "Monthly")
    assert renewal["fitness_amount"] == Decimal("28.00")
    assert by_desc["Chalk bag"]["sub_category"] == "Bea Ray Quill Stone"
    assert by_desc[None]["sub_category"] == ""


def test_merge_date_range_keeps_outside_rows_and_first_copy(spark):
    schema = "transaction_id string, date date, total_amount decimal(18,2)"
    d = dt.date
    stored = spark.createDataFrame([("a", d(2025, 1, 1), Decimal("1")), ("b", d(2025, 1, 5), Decimal("2")),
                                    ("c", d(2025, 1, 9), Decimal("3"))], schema)
    fresh = spark.createDataFrame([("b", d(2025, 1, 5), Decimal("20")), ("b", d(2025, 1, 5), Decimal("20")),
                                   ("e", d(2025, 1, 6), Decimal("5"))], schema)
    got = sorted(tuple(r) for r in merge_date_range(stored, fresh, d(2025, 1, 4), d(2025, 1, 7)).collect())
    assert got == [("a", d(2025, 1, 1), Decimal("1.00")), ("b", d(2025, 1, 5), Decimal("20.00")),
                   ("c", d(2025, 1, 9), Decimal("3.00")), ("e", d(2025, 1, 6), Decimal("5.00"))]
