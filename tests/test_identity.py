"""Similar emails: no pair is lost against a brute-force comparison."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from belay.plans.identity import similar_emails


def test_similar_emails_equal_all_pairs(spark):
    # Addresses made up for the test: random edits of a few local parts of 1 to 40 characters.
    pick = random.Random(5)
    found = {None, "a@b.example", "@b.example", "ab@b.example"}
    for size in (1, 3, 6, 7, 8, 9, 14, 16, 17, 18, 19, 20, 28, 40):
        start = "".join(pick.choice("abc") for _ in range(size))
        for _ in range(25):
            local = list(start)
            for _ in range(pick.randint(0, 4)):
                at = pick.randrange(len(local) + 1)
                local[at:at + pick.randint(0, 1)] = pick.choice(["", "x", "y"])
            found.add("".join(local) + pick.choice(["@b.example", "@b.example", "@c.example"]))
    emails = spark.createDataFrame([(e,) for e in found], "email string")
    a, b = emails.select(F.col("email").alias("email_1")), emails.select(F.col("email").alias("email_2"))
    domain = [F.substring_index(c, "@", -1) for c in ("email_1", "email_2")]
    expected = a.join(b, F.col("email_1") < F.col("email_2")).where(domain[0] == domain[1]).where(
        10 * F.levenshtein("email_1", "email_2") <= F.greatest(F.length("email_1"), F.length("email_2")))
    got = [(r.email_1, r.email_2) for r in similar_emails(emails).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == {tuple(r) for r in expected.collect()}


def test_no_side_of_similar_emails_is_sent_whole(spark, capsys):
    emails = spark.createDataFrame([("ana@b.example",), ("a" * 40 + "@b.example",)], "email string")
    similar_emails(emails).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
