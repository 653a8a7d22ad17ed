"""Line deduplication across a corpus, exact and fuzzy.

Equal lines (after normalisation) meet by their hash, however short they are. Lines
that differ meet by keys made from their rarest words:

* Up to SHORT words: if k edits lead from one line to the other, the k + 2 rarest
  words of each have two in common. A key is a pair of them, so no pair is missed.
* Longer lines: MinHash bands over the rarer three quarters of the words.

Lines with a common key are compared by edit distance in words, similar ones are
grouped by connected components, and every group keeps its first occurrence in
(doc_id, line) order.

Thousands of variants of one line may share a key. They are compared with a few
hubs of their key first; only lines that this leaves in different groups are then
compared with each other. Where many are left, they share a passage but are mostly
not similar, so only those that share one of their rarest words too are compared:
of the k + 1 rarest words of lines that k edits part, one is always common.
"""

import zlib
from functools import reduce
from itertools import chain, combinations
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tributary.llm.components import connected_components, stored
from tributary.session import passing_tables, shared_root, short_lived_shuffles
from tributary.sources.tables import read_table

SHORT = 20
BANDS, BAND_ROWS = 24, 4
WORD_BUCKETS = 1 << 18
HUBS = 4
CROWD = 32  # lines left under one key; more are told apart by a further word
LETTERS, FIRST_LETTER = 50_000, 0x0800
MAX_SEEN = 500_000  # lines that a task remembers
MAX_BROADCAST_LINES = 2_000_000  # hashes of 8 bytes; more are joined by shuffling
PLAIN = bytes(c if chr(c).isalnum() or c == 10 or c > 127 else 32 for c in range(256))


def normalised_lines(text: str | None) -> list[list[bytes]]:
    """The words of each line, lower-cased, without ASCII punctuation."""
    return [line.split() for line in (text or "").lower().encode().translate(PLAIN).split(b"\n")]


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads each value over all bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


FACTORS = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32) | np.uint32(1)


def edits(length: float, similarity: float) -> int:
    """How many words may differ in lines of which the longer has ``length`` words."""
    return int((1 - similarity) * length + 1e-9)


def word_levels(docs: DataFrame) -> np.ndarray:
    """How common words are, on a log scale, by hash bucket; counted over all texts.
    """

    def count(batches):
        sums, found = np.zeros(WORD_BUCKETS, np.int64), []

        def add():
            sums[:] += np.bincount(np.array(found, np.int64) % WORD_BUCKETS, minlength=WORD_BUCKETS)
            found.clear()

        for batch in batches:
            for text in batch["text"]:
                found += map(zlib.crc32, chain.from_iterable(normalised_lines(text.as_py())))
                if len(found) > WORD_BUCKETS:
                    add()
            add()
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(WORD_BUCKETS, np.uint8)
    levels[counts["bucket"].to_numpy()] = log_levels(counts["n"].to_numpy())
    return levels


def log_levels(n: np.ndarray) -> np.ndarray:
    """Levels of word counts. Words below one in 100,000 are equally rare, or changed words would always come first."""
    return np.minimum(255, 10 * np.log2(np.maximum(1, n / max(16, n.sum() / 100_000))))


def line_keys(lines: list[list[bytes]], levels: np.ndarray, similarity: float) -> tuple[pa.Array, pa.Array]:
    """Two lists of 32-bit keys per (non-empty) line: its MinHash bands, and pairs of its rarest words."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(lines), dtype=np.uint64), sizes)
    words = np.sort(owner << np.uint64(32) | np.fromiter(map(zlib.crc32, chain.from_iterable(lines)), np.uint64, sizes.sum()))
    # The second "the" of a line is another word than the first.
    place = np.arange(len(words))
    first = np.maximum.accumulate(np.where(np.append(True, words[1:] != words[:-1]), place, 0))
    words &= np.uint64(0xFFFFFFFF)
    level = levels[words % np.uint64(WORD_BUCKETS)].astype(np.uint64)
    token = mixed(words + ((place - first).astype(np.uint64) << np.uint64(32))) >> np.uint64(32)
    token = np.sort(owner << np.uint64(40) | level << np.uint64(32) | token).astype(np.uint32)  # rarest first in each line

    bands = np.zeros((len(lines), BANDS), np.uint64)
    long = np.flatnonzero(sizes > similarity * SHORT)
    for low in range(0, len(long), 128):
        some = long[low : low + 128]
        part = (3 * sizes[some] + 3) // 4
        ends = np.cumsum(part)
        rare = token[np.arange(ends[-1]) + np.repeat(starts[some] - ends + part, part)]
        least = np.minimum.reduceat(rare[:, None] * FACTORS, ends - part, axis=0).astype(np.uint64).reshape(len(some), BANDS, BAND_ROWS)
        for k in range(BAND_ROWS):
            bands[some] = mixed(bands[some] + least[:, :, k] + np.uint64(k + 1))

    most = edits(SHORT, similarity) + 2
    pairs = np.zeros((len(lines), most * (most - 1) // 2), np.uint64)
    n_pairs = np.zeros(len(lines), np.int64)
    for size in range(1, SHORT + 1):
        k = edits(min(SHORT, size / similarity), similarity)
        some = np.flatnonzero(sizes == size)
        if k and len(some):
            for at, (i, j) in enumerate(combinations(range(min(size, k + 2)), 2)):
                pairs[some, at] = mixed(token[starts[some] + i].astype(np.uint64) << np.uint64(32) | token[starts[some] + j])
                n_pairs[some] = at + 1

    def lists(keys: np.ndarray, counts: np.ndarray) -> pa.Array:
        flat = keys[np.arange(keys.shape[1]) < counts[:, None]].astype(np.uint32).view(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(flat))

    return lists(bands, np.where(sizes > similarity * SHORT, BANDS, 0)), lists(pairs, n_pairs)


def signed_hash(words: list[bytes]) -> int:
    h = xxh64_intdigest(b" ".join(words))
    return h - (1 << 64) if h >> 63 else h


def keyed_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, text_hash, at, hash, size, bands, pairs) per line with a word.

    The last two hold its keys; they are null where the same task gave them for an equal line before.
    """
    levels = word_levels(docs)

    def make(batches):
        seen = set()
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                found = [(row, at, words) for row, text in enumerate(part["text"]) for at, words in enumerate(normalised_lines(text.as_py())) if words]
                for low in range(0, len(found), 65_536):
                    rows, ats, lines = zip(*found[low : low + 65_536])
                    hashes = [signed_hash(words) for words in lines]
                    fresh, places = [], []
                    for h, words in zip(hashes, lines):
                        places.append(None if h in seen else len(fresh))
                        if h not in seen:
                            seen.add(h)
                            fresh.append(words)
                    if len(seen) > MAX_SEEN:
                        seen.clear()
                    yield pa.RecordBatch.from_arrays([
                        part["doc_id"].take(pa.array(rows)), part["text_hash"].take(pa.array(rows)), pa.array(ats, pa.int32()),
                        pa.array(hashes, pa.int64()), pa.array(map(len, lines), pa.int32()),
                        *(keys.take(pa.array(places, pa.int32())) for keys in line_keys(fresh, levels, similarity)),
                    ], names=["doc_id", "text_hash", "at", "hash", "size", "bands", "pairs"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return keyed.mapInArrow(make, "doc_id long, text_hash long, at int, hash long, size int, bands array<int>, pairs array<int>")


def letter_per_word(lines: list[list[bytes]]) -> list[str]:
    """Lines with each word as one character, so edit distance counts words."""
    ends = np.cumsum([0, *map(len, lines)])
    codes = np.fromiter(map(zlib.crc32, chain.from_iterable(lines)), np.uint32, ends[-1]) % LETTERS + FIRST_LETTER
    text = codes.astype("<u2").tobytes().decode("utf-16-le")
    return [text[a:b] for a, b in zip(ends, ends[1:])]


def line_texts(docs: DataFrame) -> DataFrame:
    """(hash, line): every line with each word as one character."""

    def make(batches):
        for batch in batches:
            for k in range(0, len(batch), 256):
                found = [words for text in batch["text"][k : k + 256] for words in normalised_lines(text.as_py()) if words]
                for low in range(0, len(found), 65_536):
                    lines = found[low : low + 65_536]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(map(signed_hash, lines), pa.int64()), pa.array(letter_per_word(lines)),
                    ], names=["hash", "line"])

    return docs.select("text").mapInArrow(make, "hash long, line string")


def word_bits(words: np.ndarray) -> np.ndarray:
    """4 x 64 bits; each tells whether the words that fall on it are odd in number. One edit changes two at most."""
    at = mixed(words.astype(np.uint64) + np.uint64(1)) % np.uint64(256)
    odd = np.bincount(at.astype(np.int64), minlength=256) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def told_apart(texts: DataFrame, similarity: float) -> DataFrame:
    """(hash, words, b0, b1, b2, b3) of lines.

    ``words`` are so many of a line's rarest words that similar lines have one in common; the rest are its word_bits.
    """
    counts = np.zeros(FIRST_LETTER + LETTERS, np.int64)
    for letter, n in texts.select(F.explode(F.split("line", "")).alias("letter")).where("letter != ''").groupBy("letter").count().toLocalIterator():
        counts[ord(letter)] = n

    def make(batches):
        for batch in batches:
            rare, bits = [], []
            for line in batch["line"].to_pylist():
                words = np.frombuffer(line.encode("utf-16-le"), "<u2")
                bits.append(word_bits(words))
                words = np.unique(words)
                rare.append(words[np.argsort(counts[words], kind="stable")][: edits(len(line) / similarity, similarity) + 1].astype(np.int32))
            if bits:
                yield pa.RecordBatch.from_arrays(
                    [batch["hash"], pa.array(rare, pa.list_(pa.int32())), *map(pa.array, np.array(bits).T.copy())], names=["hash", "words", "b0", "b1", "b2", "b3"]
                )

    return texts.select("hash", "line").mapInArrow(make, "hash long, words array<int>, b0 long, b1 long, b2 long, b3 long")


def small(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` stored, and marked for broadcast if they are counted to be few enough."""
    rows = stored(rows, folder)
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_LINES else rows


def similar_lines(docs: DataFrame, lines: DataFrame, similarity: float, folder: str) -> DataFrame:
    """(hash, component): the groups of distinct lines that share a key and are similar by edit distance.

    Working tables go below ``folder``.
    """
    blocks = lines.select("hash", "size", F.size("bands").alias("n_bands"), F.posexplode(F.concat("bands", "pairs")).alias("k", "key"))
    # The band's number stands above its 32 bits; pairs have none.
    block = F.col("key").cast("long") + F.when(F.col("k") < F.col("n_bands"), (F.col("k") + 1) * F.lit(2**33)).otherwise(0)
    blocks = blocks.select("hash", "size", block.alias("block"))
    # 32 bits tell the lines of a key apart; they need half the room of the whole hash.
    shared = blocks.groupBy("block").agg(F.min(F.hash("hash")).alias("low"), F.max(F.hash("hash")).alias("high")).where("low < high").select("block")
    members = stored(blocks.join(small(shared, folder), "block", "left_semi").distinct(), folder)
    ends = small(members.select("hash").distinct(), folder)
    texts = stored(line_texts(docs).join(ends, "hash", "left_semi").groupBy("hash").agg(F.first("line").alias("line")), folder)

    def allowed(x: str, y: str) -> str:
        return f"cast({1 - similarity}D * greatest({x}, {y}) + 1e-9D as int)"

    def alike(pairs: DataFrame) -> DataFrame:
        pairs = pairs.distinct().join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
        return pairs.where(f"levenshtein(x, y, {allowed('length(x)', 'length(y)')}) >= 0").drop("x", "y")

    close = f"abs(m - n) <= {allowed('m', 'n')}"
    hubs = members.groupBy("block").agg(*(F.min(F.xxhash64("hash", F.lit(k))).alias(f"h{k}") for k in range(HUBS)))
    is_hub = reduce(or_, (F.xxhash64("hash", F.lit(k)) == F.col(f"h{k}") for k in range(HUBS)))
    hubs = members.join(hubs, "block").where(is_hub).select(F.col("hash").alias("a"), F.col("size").alias("m"), "block")
    spokes = hubs.join(members.select(F.col("hash").alias("b"), F.col("size").alias("n"), "block"), "block").where(f"a != b and {close}")
    parts = connected_components(alike(spokes.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))))
    parts = parts.select(F.col("id").alias("hash"), F.col("component").alias("part"))

    members = members.join(parts, "hash", "left").select("hash", "size", "block", F.coalesce("part", "hash").alias("part"))
    apart = members.groupBy("block").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("left")).where("low < high")
    members = stored(members.join(apart.select("block", "left"), "block"), folder)
    marks = stored(told_apart(stored(texts.join(members.select("hash").distinct(), "hash", "left_semi"), folder), similarity), folder)
    word = F.explode(F.when(F.col("left") > CROWD, F.col("words")).otherwise(F.array(F.lit(0)))).alias("word")
    members = stored(members.join(marks, "hash").select("block", word, "hash", "part", "size", "b0", "b1", "b2", "b3"), folder)
    rest = members.toDF("block", "word", "a", "p", "m", "c0", "c1", "c2", "c3").join(
        members.toDF("block", "word", "b", "q", "n", "d0", "d1", "d2", "d3"), ["block", "word"]
    )
    odd = " + ".join(f"bit_count(c{k} ^ d{k})" for k in range(4))
    rest = alike(rest.where(f"p < q and {close} and {odd} <= 2 * {allowed('m', 'n')}").select("a", "b", "p", "q"))
    merged = connected_components(rest.select(F.col("p").alias("a"), F.col("q").alias("b"))).toDF("part", "component")
    return parts.join(merged, "part", "left").select("hash", F.coalesce("component", "part").alias("component")).unionAll(
        merged.join(parts, merged["part"] == parts["hash"], "left_anti").select("part", "component")
    )


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_hash, at): the lines to drop, all but the first of each group."""
    shared_root(docs.sparkSession)
    with short_lived_shuffles(docs.sparkSession), passing_tables(docs.sparkSession) as folder:
        lines = stored(keyed_lines(docs, similarity), folder)
        groups = stored(similar_lines(docs, lines, similarity, folder), folder)
        place = F.struct("doc_id", "text_hash", "at")
        # Occurrences are summed up per line first, so a line in a third of all documents moves as few rows.
        by_line = lines.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("kept"))
        by_line = stored(by_line.join(groups, "hash", "left").where("component is not null or n > 1"), folder)
        grouped = by_line.where("component is not null")
        firsts = grouped.groupBy("component").agg(F.min("kept").alias("kept"))
        drop = by_line.where("component is null").select("hash", "kept").unionAll(
            grouped.select("hash", "component").join(firsts, "component").select("hash", "kept")
        )
        return stored(lines.select("hash", place.alias("place")).join(drop, "hash").where("not place <=> kept").select("place.*"))


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` (doc_id, text, any others) with repeated lines cut from the text.

    Lines without a word stay; ``similarity`` is above 0.5. Every row stays, with an empty text if nothing is left; null stays null. Rows equal in
    doc_id and text count as one document. A column n_removed, replaced if
    there is one, tells how many lines went.
    """
    drops = repeated_lines(docs, similarity).groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("drops"))
    docs = docs.drop("n_removed")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))  # so that no column of theirs clashes with one of ours
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash"))
    left = F.array_join(F.filter(F.split("doc.text", "\n"), lambda _, k: ~F.array_contains("drops", k)), "\n")
    text = F.when(F.col("drops").isNull(), F.col("doc.text")).otherwise(left)
    return rows.join(drops, same, "left").select(
        *((text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns), F.coalesce(F.size("drops"), F.lit(0)).alias("n_removed")
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that already occurred, word for word or nearly."""
    return without_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "text", "n_removed")
