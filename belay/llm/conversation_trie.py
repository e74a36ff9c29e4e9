"""The prefix trie of conversations: which openings they share, and what sharing them saves.

The trie is built as a van Emde Boas layout divides a tree.  Sequences are cut
at half their depth, each distinct prefix up to a cut gets a name, and the
upper trie and the forests under the cuts are built by the same rule, side by
side.  Totals of the lower forests are then grafted onto the upper trie.  A
trie of any depth takes a number of passes that grows with the logarithm of
the depth only, and no task ever holds a whole conversation or all members of
a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belay.llm.common import running_total, stored

HEIGHT = 8  # tries of so many turns are built at once, without a further cut
CELL_TURNS = 256  # turn numbers that one task puts in order for a conversation
CELL_IDS = 1 << 16  # conversation ids that are joined into one piece of text
ROOT = bytes(16)


def name_of(*parts: Column) -> Column:
    """A 128-bit name of byte strings of fixed length."""
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def number_turns(turns: DataFrame, ties: list[str]) -> DataFrame:
    """Add ``depth``: the place of each turn in its conversation, from 1.

    Turns go by ``turn``, null first, and then by the columns ``ties``.
    """
    cell = F.coalesce(F.expr(f"turn div {CELL_TURNS}"), F.lit(-(1 << 63)))
    order = [F.col(c).asc_nulls_first() for c in ["turn", *ties]]
    return running_total(turns, "conv_id", order, cell, F.lit(1), "depth").withColumn("depth", F.col("depth") + 1)


def name_cuts(pieces: DataFrame, most: int) -> DataFrame:
    """Name what lies before and up to each piece of a conversation: conv_id, place, start, end.

    ``pieces`` has conv_id, place (from 0, at most ``most``) and name.
    Neighbouring pieces are joined to longer ones until one is left; the names of
    the cuts between longer pieces then give those between the shorter ones.
    """
    if most == 0:
        return pieces.select("conv_id", "place", F.lit(ROOT).alias("start"), name_of(F.lit(ROOT), F.col("name")).alias("end"))
    odd = F.col("place") % 2 == 1
    pairs = stored(pieces.groupBy("conv_id", F.expr("place div 2").alias("place")).agg(
        F.max(F.when(~odd, F.col("name"))).alias("first"), F.max(F.when(odd, F.col("name"))).alias("second")), "pieces")
    longer = pairs.select("conv_id", "place", name_of(F.col("first"), F.coalesce("second", F.lit(b""))).alias("name"))
    cuts = name_cuts(longer, most // 2).join(pairs, ["conv_id", "place"])
    middle = name_of(F.col("start"), F.col("first"))
    halves = F.array(F.struct((F.col("place") * 2).alias("place"), F.col("start"), middle.alias("end")),
                     F.struct((F.col("place") * 2 + 1).alias("place"), middle.alias("start"), F.col("end")))
    return cuts.select("conv_id", F.explode(F.when(F.col("second").isNull(), F.slice(halves, 1, 1)).otherwise(halves)).alias("half")) \
        .select("conv_id", "half.*")


def graft(cuts: DataFrame, most: int) -> DataFrame:
    """Sum up whole subtrees: name, leaves, saved of all that lies under each cut node.

    ``cuts`` has the name of each node on a cut, ``up`` (the node on the cut
    above it), place (the number of cuts above it, at most ``most``), and the
    leaves and savings between it and the next cut.
    """
    if most == 0:
        return cuts.select("name", "leaves", "saved")
    even, odd = cuts.where("place % 2 = 0"), cuts.where("place % 2 = 1")

    def onto(nodes: DataFrame, lower: DataFrame) -> DataFrame:
        """Add to each node what lies under the nodes of ``lower`` next to it."""
        sums = lower.groupBy(F.col("up").alias("name")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        return nodes.join(sums, "name", "left").withColumns({
            c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaves", "saved")}).drop("more_leaves", "more_saved")

    above = odd.select(F.col("name").alias("up"), F.col("up").alias("above"))
    upper = stored(onto(even, odd).join(above, "up", "left")
                   .select("name", F.col("above").alias("up"), F.expr("place div 2").alias("place"), "leaves", "saved"), "upper_trie")
    totals = stored(graft(upper, most // 2), "grafted")
    under = totals.join(even.select("name", "up"), "name")
    return totals.unionByName(onto(odd, under).select("name", "leaves", "saved"))


def hash_members(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ascending, comma-joined ids of the conversations that end there.

    Ids are joined in pieces first; the pieces of a node then pass through its
    hash one after the other, so a node with very many members needs no memory.
    """
    pieces = ends.groupBy("name", F.expr(f"floor(conv_id / {CELL_IDS}.0D)").alias("cell")) \
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()
        for batch in batches:
            names, hashes = [], []
            for name, ids in zip(batch["name"].to_pylist(), batch["ids"], strict=True):
                if name == last:
                    state.update(b",")
                else:
                    if last is not None:
                        names.append(last)
                        hashes.append(state.hexdigest())
                    last, state = name, hashlib.sha256()
                state.update(ids.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(hashes, pa.string())], names=["name", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], names=["name", "ends_sha256"])

    return pieces.repartition("name").sortWithinPartitions("name", "cell").select("name", "ids") \
        .mapInArrow(add_up, "name binary, ends_sha256 string")


def _members(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and node on its way: name, path (names from the cut above to its parent), depth, words, ends."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    named = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", name_of(F.length(role).cast("string").cast("binary"), F.lit(b":"), role.cast("binary"), text.cast("binary")).alias("turn_name"),
        F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).cast("bigint").alias("words"))
    numbered = stored(number_turns(named, ["turn_name"]), "turns")
    blocks = stored(numbered.groupBy("conv_id", F.expr(f"(depth - 1) div {HEIGHT}").alias("place")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "turn_name", "words"))).alias("turns")), "blocks")
    pieces = blocks.select("conv_id", "place", name_of(F.array_join(F.transform("turns", lambda t: F.hex(t["turn_name"])), "").cast("binary")).alias("name"))
    most = blocks.agg(F.max("place")).first()[0] or 0
    sizes = numbered.groupBy("conv_id").agg(F.max("depth").alias("size"))
    path = F.aggregate("turns", F.array("start"), lambda names, t: F.concat(names, F.array(name_of(F.element_at(names, -1), t["turn_name"]))))
    # The last turn before a cut has the name of the cut.
    path = F.when(F.size("turns") == HEIGHT, F.concat(F.slice(path, 1, HEIGHT), F.array("end"))).otherwise(path)
    below = blocks.join(name_cuts(pieces, most), ["conv_id", "place"]).join(sizes, "conv_id") \
        .select("conv_id", "size", "turns", path.alias("path")) \
        .select("conv_id", "size", "path", F.posexplode("turns").alias("at", "turn")) \
        .select("conv_id", F.col("path")[F.col("at") + 1].alias("name"), F.slice("path", F.lit(1), F.col("at") + 1).alias("path"),
                "turn.depth", "turn.words", (F.col("turn.depth") == F.col("size")).alias("ends"))
    every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).union(numbered.select("conv_id")).distinct()
    top = every.join(sizes, "conv_id", "left").select(
        "conv_id", F.lit(ROOT).alias("name"), F.array().cast("array<binary>").alias("path"), F.lit(0).cast("bigint").alias("depth"),
        F.lit(0).cast("bigint").alias("words"), F.col("size").isNull().alias("ends"))
    return top.unionByName(below)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the root, which every conversation shares.

    ``turns`` needs conv_id, turn, role and text; ``conversations`` needs
    conv_id and may name conversations without turns.  Other columns are
    ignored.  Returns, per node:

    * conv_id: the smallest conversation that starts with it; depth: its
      number of turns; parent_conv_id: the parent's conv_id, null for the root;
    * n_convs: conversations that start with it; n_children; n_leaves: nodes
      without children in its subtree, itself included;
    * saved_tokens: words that need not be read again if every turn of the
      subtree is read once for all conversations that share it;
    * ends_sha256: a hash of the conversations that end with it.

    Turns go by ``turn``, null first; equal turn numbers go by a hash of role
    and text, so repeated rows are repeated turns.  Null role and text count
    as empty.  Rows without a conv_id are left out.  Without any
    conversation there is no root and no row.
    """
    members = stored(_members(turns, conversations), "members")
    found = members.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("words").alias("words"), F.count("*").alias("n_convs"),
        F.count_if("ends").alias("n_ends"), F.first("path").alias("path"))
    nodes = stored(found.withColumns({
        "leaves": (F.col("n_ends") == F.col("n_convs")).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("words")}), "nodes")
    up = F.get("path", F.lit(0))
    between = nodes.groupBy(up.alias("name")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    cuts = stored(nodes.where(F.col("depth") % HEIGHT == 0).select("name", up.alias("up"), F.expr(f"depth div {HEIGHT}").alias("place"))
                  .join(between, "name", "left").fillna(0, ["leaves", "saved"]), "cuts")
    below = graft(cuts, cuts.agg(F.max("place")).first()[0] or 0)
    whole = nodes.join(below.select("name", F.col("leaves").alias("lower_leaves"), F.col("saved").alias("lower_saved")), "name", "left") \
        .withColumns({c: F.col(c) + F.coalesce(f"lower_{c}", F.lit(0)) for c in ("leaves", "saved")})
    # What a node holds counts for itself and for all above it up to the cut; what lies above the cut has it already.
    own = F.struct("name", "leaves", "saved", F.lit(0).cast("bigint").alias("children"))
    parent = F.element_at("path", -1)
    shares = F.transform("path", lambda name, i: F.struct(
        name.alias("name"), F.when(i > 0, F.col("leaves")).otherwise(0).alias("leaves"),
        F.when(i > 0, F.col("saved")).otherwise(0).alias("saved"), (i == F.size("path") - 1).cast("bigint").alias("children")))
    totals = whole.select(F.explode(F.concat(F.array(own), shares)).alias("share")).select("share.*").groupBy("name").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.sum("children").alias("n_children"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = hash_members(members.where("ends").select("name", "conv_id"))
    return nodes.select("name", "conv_id", "depth", "n_convs", F.when(F.size("path") > 0, parent).alias("parent")) \
        .join(totals, "name").join(parents, "parent", "left").join(ends, "name", "left") \
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
