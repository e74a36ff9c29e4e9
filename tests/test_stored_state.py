"""Stored tables and logs: whose they are, empty runs and reruns."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from belay.plans import audience, ledger, visits
from belay.sources.parts import list_parts
from belay.sources.sinks import read_current, read_log, store, warehouse, write_run_partition
from belay.sources.tables import SCHEMAS

DAY = dt.date(2025, 6, 30)
SCHEMA = "customer_id bigint, flag_type string"


def test_each_folder_of_landed_tables_has_its_own_stored_tables(spark, small_dir, sf_dir):
    alone = visits.checkins_upsert(spark, small_dir).count()
    visits.checkins_upsert(spark, sf_dir).count()
    assert visits.checkins_upsert(spark, small_dir).count() == alone
    assert warehouse(spark, small_dir) == warehouse(spark, small_dir + "/") != warehouse(spark, sf_dir)


def test_log_keeps_jobs_apart_and_reruns_replace_only_their_own(spark, tmp_path):
    root = str(tmp_path)

    def rows(*ids):
        return spark.createDataFrame([(i, "winback") for i in ids], SCHEMA)

    assert read_log(spark, root, "events") is None
    write_run_partition(rows(), root, "events", DAY, "one")
    assert read_log(spark, root, "events").count() == 0
    write_run_partition(rows(1, 2), root, "events", DAY, "one")
    write_run_partition(rows(3), root, "events", DAY, "two")
    write_run_partition(rows(4), root, "events", DAY + dt.timedelta(days=1), "one")
    assert sorted(r.customer_id for r in read_log(spark, root, "events").collect()) == [1, 2, 3, 4]
    write_run_partition(rows(), root, "events", DAY, "one")
    assert sorted(r.customer_id for r in read_log(spark, root, "events").collect()) == [3, 4]


def test_a_failed_read_is_not_taken_for_a_missing_table(spark, tmp_path):
    root = str(tmp_path)
    assert read_current(spark, root, "t") is None
    store(spark.range(3), "t", root)
    assert read_current(spark, root, "t").count() == 3
    for part in (tmp_path / "t" / "_current").glob("part-*"):
        part.write_bytes(b"\x1f\x8b broken")
    (tmp_path / "t" / "_current" / "part-x.json.gz").write_bytes(b"broken on purpose for the test")
    with pytest.raises(Exception):
        read_current(spark, root, "t")


def test_events_of_both_offers_stay_and_carry_the_run_time(spark, sf_dir, tmp_path):
    when, out = dt.datetime(2025, 12, 31), str(tmp_path)
    first = audience.first_visit_offer(spark, sf_dir, when, out=out).count()
    second = audience.second_visit_offer(spark, sf_dir, when, out=out).count()
    log = read_log(spark, out, "flag_events").collect()
    assert first and second and len(log) == first + second
    assert {r.event_date for r in log} == {when}


def test_a_day_without_offers_does_not_stop_the_next(spark, small_dir, tmp_path):
    early, out = dt.datetime(2010, 1, 1), str(tmp_path)
    audience.audience_run(spark, small_dir, early, out=out).count()
    audience.audience_run(spark, small_dir, early + dt.timedelta(days=1), out=out).count()


def test_a_refund_has_the_same_category_in_a_merge_and_a_full_build(spark, sf_dir, tmp_path):
    whole = ledger.ledger_build(spark, sf_dir, out=str(tmp_path))
    merged = ledger.ledger_date_range_merge(spark, sf_dir, start=dt.date(2025, 3, 1), end=dt.date(2025, 6, 30), out=str(tmp_path))
    keys = ["transaction_id", "date", "revenue_category", "sub_category", "total_amount"]
    assert whole.select(keys).exceptAll(merged.select(keys)).count() == 0
    assert merged.count() == whole.count()
    assert merged.where("pre_tax_amount + tax_amount <> total_amount").count() == 0


def visit(checkin: int, customer: int, month: int, ingested: int) -> tuple:
    """A made-up delivery of a visit."""
    row = {"checkin_id": checkin, "customer_id": customer, "checkin_datetime": dt.datetime(2025, month, 3), "location_name": "North",
           "ingested_at": dt.datetime(2025, 6, ingested)}
    return tuple(row.get(c.split()[0]) for c in SCHEMAS["visits"].split(", "))


def test_tied_deliveries_give_one_table_in_any_order(spark, tmp_path):
    rows = [visit(1, 5, 1, 1), visit(1, 9, 1, 1), visit(1, 7, 2, 1), visit(2, 3, 1, 2), visit(2, 4, 3, 1)]
    found = set()
    for i, order in enumerate(([0, 1, 2, 3, 4], [4, 2, 1, 3, 0], [1, 0, 4, 2, 3])):
        for at in order:
            table = visits.store_checkins(spark.createDataFrame([rows[at]], SCHEMAS["visits"]), str(tmp_path / str(i)))
        found.add(tuple(sorted((r.checkin_id, r.customer_id) for r in table.collect())))
    assert found == {((1, 9), (2, 3))}


def test_a_merge_leaves_other_months_alone(spark, sf_dir, tmp_path):
    root = str(tmp_path)
    visits.store_checkins(spark.createDataFrame([visit(i, i, i, 1) for i in range(1, 7)], SCHEMAS["visits"]), root)
    before = list_parts(spark, root, "checkins")
    # The visit moves from March to May with its correction.
    visits.store_checkins(spark.createDataFrame([visit(3, 3, 5, 2)], SCHEMAS["visits"]), root)
    after = list_parts(spark, root, "checkins")
    assert {m for m in before if before[m] != after.get(m)} == {"2025-03", "2025-05"}

    ledger.ledger_build(spark, sf_dir, out=root)
    before = list_parts(spark, root, "ledger")
    ledger.ledger_date_range_merge(spark, sf_dir, end=dt.date(2025, 7, 15), out=root)
    after = list_parts(spark, root, "ledger")
    assert {m for m in before if before[m] != after[m]} == {"2025-07"}


@pytest.mark.parametrize("job,unread", [
    (visits.visit_profile, {"entry_method", "entry_method_description", "location_name", "free_entry_reason"}),
    (visits.frequent_visitors, {"location_name", "free_entry_reason"}),
], ids=lambda v: getattr(v, "__name__", ""))
def test_reports_read_no_visit_column_behind_those_they_use(spark, small_dir, job, unread):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and not any({field.split(":")[0] for field in scan.split(",")} & unread for scan in scans)
