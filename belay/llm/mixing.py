"""Mix sources to target weights without repeating any too often.

Each source gets a share of the mix by its weight.  A source too small for
its share is repeated up to a limit; what it cannot fill goes to the others
by their weights.  Whole repetitions take every document, and the fractional
rest a seeded sample of whole documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.llm.common import read_rows, running_total, stored

WEIGHTS = (5, 2, 1)
CELLS = 1024  # parts that a source is sampled in


def water_fill(sizes: Sequence[int], weights: Sequence[float], total: float, epochs: float) -> list[float]:
    """Shares of ``total`` by ``weights``, none above ``epochs`` times its size.

    What is cut off is shared again by weight among the rest until no share
    is above its limit.
    """
    limits = [float(epochs * s) for s in sizes]
    targets = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), min(total, sum(limits))
    while free:
        per_weight = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * per_weight >= limits[i]}
        for i in full or free:
            targets[i] = limits[i] if full else weights[i] * per_weight
        left -= sum(limits[i] for i in full)
        free = free - full if full else set()
    return targets


def word_count(text: Column) -> Column:
    """Runs of anything but space and \\t to \\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def place(seed: int) -> Column:
    """A document's seeded place in the sampling order, 0 to 2**63 - 1, by its id and text."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1)


def sampling_steps(sizes: DataFrame, rests: dict[str | None, float]) -> dict[str | None, list[tuple[int, int, float]]]:
    """Which documents fill the ``rests`` of their sources, as steps (after, last, longest).

    In seeded order every document is taken that still fits.  A step takes
    those from behind place ``after`` up to ``last`` with ``longest`` words at
    most; it ends before the first one longer than what is then open.  All
    shorter ones behind it are summed up anew until none fits.  What is open
    about halves with each step, so the steps of a source are few.
    """
    steps: dict[str | None, list[tuple[int, int, float]]] = {source: [] for source in rests}
    gaps = [(source, -1, rest) for source, rest in rests.items() if rest >= 1]
    while gaps:
        limits = F.broadcast(sizes.sparkSession.createDataFrame(gaps, "_source string, after bigint, longest double"))
        fitting = sizes.join(limits, sizes["source"].eqNullSafe(limits["_source"])) \
            .where("size > 0 and place > after and size <= longest").drop("_source")
        ordered = running_total(fitting, "source", [F.col("place"), F.col("size")], F.shiftright("place", 53),
                                F.col("size"), "before")
        taken = ordered.where("before + size <= longest").groupBy("source", "after", "longest").agg(
            F.max("place").alias("last"), F.max(F.col("before") + F.col("size")).alias("filled")).collect()
        for r in taken:
            steps[r["source"]].append((r["after"], r["last"], r["longest"]))
        gaps = [(r["source"], r["last"], r["longest"] - r["filled"]) for r in taken if r["longest"] - r["filled"] >= 1]
    return steps


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, epochs: float = 2,
                seed: int = 17) -> DataFrame:
    """Add size, source_size, target and repeats (how often the mix takes the document) to ``docs``.

    Columns that already have one of these names are replaced.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Sizes are words.
    Sources in code-point order, null last, take the ``weights`` in turn and
    together fill ``share`` times the size of all documents, each at most
    ``epochs`` times its own.  The same seed gives the same mix.  Documents
    without words are taken with their source's whole repetitions only.  Rows
    equal in id and text are sampled together.
    One row per source passes through the driver, never one per document.
    """
    spark = docs.sparkSession
    sized = docs.drop("source_size", "target", "repeats").withColumn("size", word_count(F.col("text")))
    narrow = stored(sized.select("source", "size", place(seed).alias("place")), "sizes")
    totals = sorted(((r["source"], r["size"]) for r in narrow.groupBy("source").agg(F.sum("size").alias("size"))
                     .collect()), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in totals]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), epochs)
    whole = [int(target / size + 1e-9) if size else 0 for size, target in zip(sizes, targets, strict=True)]
    steps = sampling_steps(narrow, {source: target - n * size for (source, size), target, n
                                    in zip(totals, targets, whole, strict=True)})
    plan = F.broadcast(spark.createDataFrame(
        [(source, size, target, n, steps[source]) for (source, size), target, n in zip(totals, targets, whole, strict=True)],
        "_source string, source_size bigint, target double, _whole bigint, "
        "_steps array<struct<after: bigint, last: bigint, longest: double>>"))
    sampled = (F.col("size") > 0) & F.exists("_steps", lambda step: (F.col("_place") > step["after"])
                                             & (F.col("_place") <= step["last"]) & (F.col("size") <= step["longest"]))
    return sized.withColumn("_place", place(seed)).join(plan, sized["source"].eqNullSafe(plan["_source"])) \
        .withColumn("repeats", F.col("_whole") + sampled.cast("bigint")).drop("_source", "_whole", "_steps", "_place")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its plan says."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    planned = mixing_plan(rows, **options).where("repeats > 0")
    return planned.select("row", F.explode(F.expr("sequence(1, repeats)"))).select("row.*")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of 150 % of the corpus takes."""
    docs = read_rows(spark, base, "documents").select("doc_id", "text", "source")
    return mixing_plan(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("repeats") * F.col("size")).alias("taken"))
