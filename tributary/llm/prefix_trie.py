"""Prefix trie of conversations: which of them start with the same turns.

Conversations are first grouped by digests of whole blocks of turns. Only inside
blocks where a group splits or ends are single turns compared. Every shared prefix
belongs to its smallest conversation, so the nodes of a conversation form one chain,
and sums over subtrees need no level-by-level passes.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.components import stored

FREQUENT = 10_000
PREFIX = ["depth", "p1", "p2"]


def prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv, depth, p1, p2, words, last) for every first ``depth`` turns of every conversation, from depth 0.

    ``p1`` and ``p2`` are a 128-bit digest: hashes of (place, role, text), joined by XOR.
    ``words`` counts those of the prefix's last turn; ``last`` marks the whole conversation.
    """
    turn = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("conv"), F.lit(1).alias("is_turn"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    start = ids.select("conv_id").unionByName(turns.select("conv_id")).where("conv_id is not null").distinct()
    start = start.select("conv_id", F.lit(0), F.lit(None), F.lit(""), F.lit(""))
    order = Window.partitionBy("conv").orderBy("is_turn", F.col("turn").asc_nulls_first(), "role", "text")
    placed = turn.unionAll(start).withColumn("depth", F.row_number().over(order) - 1)

    def digest(seed):
        one = F.when(F.col("is_turn") == 1, F.xxhash64(F.lit(seed), "depth", "role", "text")).otherwise(F.lit(0))
        return F.bit_xor(one).over(order.rowsBetween(Window.unboundedPreceding, 0))

    return placed.select(
        "conv", "depth", digest(1).alias("p1"), digest(2).alias("p2"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
        F.lead("depth").over(order).isNull().alias("last"),
    )


def shared(rows: DataFrame) -> DataFrame:
    """``rows`` with ``owner``, the smallest conversation of the same prefix, and ``n``, how many have it.

    Prefixes that more than one in FREQUENT rows have, at most FREQUENT of them, are
    looked up by broadcast, so no task gets all rows of a popular opening.
    """
    rows = stored(rows)
    groups = stored(rows.groupBy(*PREFIX).agg(F.min("conv").alias("owner"), F.count("*").alias("n")))
    often = rows.count() / FREQUENT
    popular = F.broadcast(groups.where(F.col("n") > often))
    rest = rows.join(popular, PREFIX, "left_anti").join(groups.where(F.col("n") <= often), PREFIX)
    return rows.join(popular, PREFIX).unionByName(rest)


def owned_prefixes(rows: DataFrame, block: int) -> DataFrame:
    """``rows`` of prefixes() with their owner and ``n``, by blocks first.

    A prefix inside a block that its whole group runs through is left to the owner;
    one that a single conversation reached already is that conversation's own.
    """
    columns = ["conv", "depth", "owner", "n", "words", "last"]
    ends = stored(shared(rows.where(F.col("depth") % block == 0)).select(columns))
    along = Window.partitionBy("conv").orderBy("depth")
    blocks = ends.select(
        "conv", F.col("depth").alias("begin"), F.col("owner").alias("owner_before"), F.col("n").alias("n_before"),
        F.lead("n").over(along).alias("n_after"),
    )
    inner = rows.where(F.col("depth") % block != 0).withColumn("begin", F.col("depth") - F.col("depth") % block)
    inner = stored(inner.join(blocks, ["conv", "begin"]))
    through = F.coalesce(F.col("n_before") == F.col("n_after"), F.lit(False)) | (F.col("n_before") == 1)
    whole = inner.where(through & (F.col("conv") == F.col("owner_before")))
    whole = whole.withColumn("owner", F.col("conv")).withColumn("n", F.col("n_before"))
    split = shared(inner.where(~through).select(rows.columns))
    return ends.unionByName(whole.select(columns)).unionByName(split.select(columns))


def ending_hashes(ends: DataFrame) -> DataFrame:
    """(conv, depth, ends_sha256) of the comma-joined ids of the conversations that end at a node.

    Ids are joined in runs of at most 4096; a node's runs pass its hash in order, so
    memory stays small however many copies a conversation has.
    """
    runs = ends.groupBy("owner", "depth", F.shiftright("conv", 12).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids")
    )

    def hashed(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for owner, depth, ids in zip(*(batch[c].to_pylist() for c in ("owner", "depth", "ids"))):
                if (owner, depth) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (owner, depth), hashlib.sha256(ids.encode())
            yield table(done)
        if node:
            yield table([(*node, digest.hexdigest())])

    def table(rows):
        kinds = pa.int64(), pa.int32(), pa.string()
        parts = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(p, k) for p, k in zip(parts, kinds)], names=["conv", "depth", "ends_sha256"])

    laid = runs.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "run")
    return laid.mapInArrow(hashed, "conv long, depth int, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row per distinct sequence of first turns (node), from the root without turns.

    ``turns``: conv_id long, turn, role, text; other columns are ignored. ``ids``
    (conv_id) may name conversations without turns; they reach only the root. Turns
    are ordered by turn (null first), then role and text; repeated rows are turns of
    their own; null role or text counts as empty; rows without conv_id are left out.
    Without conversations there are no nodes.

    conv_id: smallest conversation that starts so; depth: turns; parent_conv_id: the
    parent's conv_id; n_convs; n_children; n_leaves: childless nodes in the subtree,
    itself included; saved_tokens: words that the subtree's nodes repeat; ends_sha256: SHA-256 of
    the ascending ids, comma-joined, of conversations that end here.
    """
    rows = stored(prefixes(turns, turns.select("conv_id").limit(0) if ids is None else ids))
    rows = stored(owned_prefixes(rows, block))
    nodes = rows.where("conv = owner")
    chains = stored(nodes.groupBy("conv").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.sum((F.col("n") - 1) * F.col("words")).alias("saved")
    ))
    # Where a chain's conversation leaves the chains of smaller ones; the lowest such place is the chain's parent.
    left = rows.where("conv != owner").groupBy("conv", "owner").agg(F.max("depth").alias("at")).join(chains, "conv")
    left = stored(left)
    parents = left.where("at = top - 1")
    branches = stored(parents.groupBy(F.col("owner").alias("conv"), F.col("at").alias("depth")).agg(F.count("*").alias("branches")))
    tips = chains.select("conv", F.col("bottom").alias("depth")).join(branches, ["conv", "depth"], "left_anti")
    below = left.join(tips.select("conv", F.lit(1).alias("tip")), "conv", "left")
    below = below.groupBy(F.col("owner").alias("conv"), F.col("at").alias("depth")).agg(
        F.sum("saved").alias("saved_below"), F.count("tip").alias("tips_below")
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    n_children = zero("branches") + (F.col("depth") < F.col("bottom")).cast("int")
    upwards = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    placed = nodes.join(chains.drop("saved"), "conv").join(branches, ["conv", "depth"], "left").join(below, ["conv", "depth"], "left")
    placed = placed.join(parents.select("conv", F.col("top").alias("depth"), F.col("owner").alias("above")), ["conv", "depth"], "left")
    placed = placed.join(ending_hashes(rows.where("last")), ["conv", "depth"], "left")
    return placed.select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"),
        F.when(F.col("depth") > F.col("top"), F.col("conv")).otherwise(F.col("above")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), n_children.cast("bigint").alias("n_children"),
        F.sum(zero("tips_below") + (n_children == 0).cast("int")).over(upwards).alias("n_leaves"),
        F.sum(zero("saved_below") + (F.col("n") - 1) * F.col("words")).over(upwards).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
