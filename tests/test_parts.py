"""Tables that change one part at a time."""

from __future__ import annotations

from pyspark.sql import functions as F

from belay.sources.parts import list_parts, parts_of, read_parts, write_parts

SCHEMA = "id bigint, month string"


def rows(spark, *ids):
    return spark.createDataFrame([(i, f"2025-{i // 10:02d}") for i in ids], SCHEMA)


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_only_touched_parts_change_their_files(spark, tmp_path):
    root, month = str(tmp_path), F.col("month")
    assert read_parts(spark, root, "t") is None
    write_parts(rows(spark, 11, 12, 21, 31), root, "t", month)
    first = list_parts(spark, root, "t")
    assert set(first) == {"2025-01", "2025-02", "2025-03"}

    stored = read_parts(spark, root, "t", ["2025-02"])
    assert ids(stored) == [21] and stored.columns == ["id", "month", "_part"]
    write_parts(stored.drop("_part").union(rows(spark, 22)), root, "t", month, replaced=["2025-02"])
    second = list_parts(spark, root, "t")
    assert {p for p in first if first[p] == second[p]} == {"2025-01", "2025-03"}
    assert ids(read_parts(spark, root, "t")) == [11, 12, 21, 22, 31]

    write_parts(rows(spark, 13), root, "t", month, replaced=[])
    assert ids(read_parts(spark, root, "t", ["2025-01", "2030-01"])) == [11, 12, 13]
    write_parts(rows(spark), root, "t", month, replaced=["2025-01"])
    assert ids(read_parts(spark, root, "t")) == [21, 22, 31]
    assert ids(read_parts(spark, root, "t", ["2030-01"])) == []


def test_odd_part_names_and_empty_tables(spark, tmp_path):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a/b=c d"), (4, "ü:*")], SCHEMA)
    write_parts(odd.where("false"), str(tmp_path), "t", F.col("month"))
    assert read_parts(spark, str(tmp_path), "t").collect() == []
    write_parts(odd, str(tmp_path), "t", F.coalesce("month", F.lit("none")), replaced=[])
    assert {(r["id"], r["month"]) for r in read_parts(spark, str(tmp_path), "t").collect()} == {(1, None), (2, ""), (3, "a/b=c d"), (4, "ü:*")}
    assert ids(read_parts(spark, str(tmp_path), "t", ["a/b=c d", "none"])) == [1, 3]
    assert parts_of(odd.where("id = 3"), F.col("month")) == ["a/b=c d"]
