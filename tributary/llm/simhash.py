"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Links are found by the generalised pigeonhole: the 64 bits are cut into parts,
and a query fingerprint searches part i within radius t_i. If the radii sum to
``max_bits - parts + 1``, every fingerprint within ``max_bits`` is met in at
least one part, so a query may spend its radii where its own values are rare.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.session import shared_root
from tributary.sources.tables import read_table

BITS = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a whole text: a bit is 1 if it is set in over half of the shingle hashes.

    A-Z is lower-cased; words are split at ASCII white space; repeated shingles
    count each time. A shorter text is one shingle; one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    if len(parts) < words:
        shingles = iter([b" ".join(parts)])
    else:
        shingles = map(b" ".join, zip(*(parts[k:] for k in range(words))))
    hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fp): the fingerprint of each document, as a signed 64-bit integer."""

    def make(batches):
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["text_hash"], pa.array(np.array(found, dtype="<u8").view("<i8"))],
                names=["doc_id", "text_hash", "fp"],
            )

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return keyed.mapInArrow(make, "doc_id long, text_hash long, fp long")


def correlated_parts(fps: DataFrame, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts that each hold bits correlated with one another.

    Counts over all fingerprints; only the 64 x 64 table of sums leaves the executors.
    """

    def count(batches):
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch["fp"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            both, n = both + bits.T @ bits, n + len(bits)
        at = np.arange(BITS * BITS)
        if n:
            yield pa.RecordBatch.from_pydict({"cell": at, "both": both.ravel().astype("i8"), "n": np.full(BITS**2, n)})

    sums = fps.mapInArrow(count, "cell long, both long, n long").groupBy("cell").agg(F.sum("both"), F.sum("n"))
    both, n = np.zeros(BITS * BITS), 1
    for cell, x, n in sums.collect():
        both[cell] = x
    both = both.reshape(BITS, BITS) / n
    mean = np.diag(both)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs((both - np.outer(mean, mean)) / np.outer(spread, spread))
    left, out = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        mine = [max(left, key=lambda b: related[b, list(left)].sum())]
        left.discard(mine[0])
        while len(mine) < size:
            mine.append(max(left, key=lambda b: related[b, mine].sum()))
            left.discard(mine[-1])
        out.append(sorted(mine))
    return out


def flips(bits: list[int], radius: int) -> list[int]:
    """Signed masks that change exactly ``radius`` of ``bits``."""
    return [signed(sum(1 << b for b in some)) for some in combinations(bits, radius)]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def allocated(fps: DataFrame, parts: list[list[int]], max_bits: int) -> DataFrame:
    """Add t0, t1, ...: the search radius of each part for each fingerprint (-1: not searched).

    Dynamic programming over the parts: cost(part, radius) is the number of probes
    times one more than the fingerprints that share the query's value there.
    ``best`` maps the radii spent so far to the cheapest (cost, radii) struct.
    """
    total = max_bits - len(parts) + 1
    for k, bits in enumerate(parts):
        value = F.col("fp").bitwiseAND(F.lit(signed(sum(1 << b for b in bits))))
        sizes = fps.groupBy(value.alias(f"v{k}")).agg(F.count("*").alias(f"n{k}"))
        fps = fps.withColumn(f"v{k}", value).join(sizes, f"v{k}")
    best = {0: (F.lit(0.0), [])}
    for k, bits in enumerate(parts):
        options: dict[int, list] = {}
        for spent, (cost, radii) in best.items():
            for r in range(-1, max_bits + 1):
                probes = sum(comb(len(bits), x) for x in range(r + 1))
                options.setdefault(spent + r, []).append((cost + F.lit(float(probes)) * (F.col(f"n{k}") + 1), [*radii, r]))
        best = {}
        for spent, ways in options.items():
            least = ways[0][0] if len(ways) == 1 else F.least(*(c for c, _ in ways))
            fps = fps.withColumn(f"c{k}_{spent + 9}", least)
            chosen = [F.lit(r) if isinstance(r, int) else r for r in ways[-1][1]]
            for cost, radii in reversed(ways[:-1]):
                chosen = [F.when(cost <= least, r).otherwise(c) for r, c in zip(radii, chosen)]
            for i, c in enumerate(chosen):
                fps = fps.withColumn(f"r{k}_{spent + 9}_{i}", c)
            best[spent] = (F.col(f"c{k}_{spent + 9}"), [F.col(f"r{k}_{spent + 9}_{i}") for i in range(len(chosen))])
    return fps.select("fp", *(c.alias(f"t{i}") for i, c in enumerate(best[total][1])))


def changed(part: int, value):
    """The probe that a mask makes of a part's value."""
    return lambda mask: F.struct(F.lit(part).alias("part"), value.bitwiseXOR(mask).alias("value"))


def close_fingerprints(fps: DataFrame, max_bits: int = 2, parts: int = 2) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints that differ in at most ``max_bits`` bits, at least once."""
    groups = correlated_parts(fps, parts)
    queries = allocated(fps, groups, max_bits)
    values, probes = [], F.array().cast("array<struct<part:int,value:bigint>>")
    for k, bits in enumerate(groups):
        value = F.col("fp").bitwiseAND(F.lit(signed(sum(1 << b for b in bits))))
        values.append(F.struct(F.lit(k).alias("part"), value.alias("value")))
        for r in range(max_bits + 1):
            near = F.transform(F.array(*map(F.lit, flips(bits, r))), changed(k, value))
            probes = F.concat(probes, F.when(F.col(f"t{k}") >= r, near).otherwise(F.array()))
    index = fps.select(F.col("fp").alias("b"), F.inline(F.array(*values)))
    asked = queries.select(F.col("fp").alias("a"), F.inline(probes))
    return asked.join(index, ["part", "value"]).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    ).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id, component_text) per row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable by links of at most
    ``max_bits`` differing bits, ``component_text`` the hash of that document's
    text. Null and blank texts have fingerprint 0 and link like any other; a null
    doc_id is never a component's id unless all are null; repeated rows stay.
    Copies share one fingerprint, so links are made between distinct fingerprints only.
    """
    shared_root(docs.sparkSession)
    made = fingerprints(docs, words).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    firsts = made.groupBy("fp").agg(first.alias("first")).checkpoint()
    groups = connected_components(close_fingerprints(firsts.select("fp"), max_bits))
    known = firsts.join(groups.withColumnRenamed("id", "fp"), "fp", "left").withColumn(
        "group", F.coalesce("component", "fp")
    )
    least = known.groupBy("group").agg(F.min("first").alias("least"))
    found = known.join(least, "group").select(
        "fp", F.col("least.doc_id").alias("component_id"), F.col("least.text_hash").alias("component_text")
    )
    return made.join(found, "fp").select("doc_id", "fp", "component_id", "component_text")


def one_of_each_group(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, any others) whose doc_id is the smallest of their near-duplicate group.

    Documents without a doc_id stay only where their whole group has none. Rows
    equal in doc_id and text are copies: one of them stays.
    """
    kept = near_duplicates(docs, words, max_bits).select("component_id", "component_text").distinct()
    held = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    same = F.col("id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("component_text"))
    return held.join(kept, same, "left_semi").dropDuplicates(["id", "text_hash"]).select("doc.*")


def document_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint, in hex, and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
