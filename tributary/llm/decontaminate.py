"""Benchmark decontamination: find and remove benchmark passages in documents.

A benchmark item becomes windows of ``size`` consecutive words. Their hashes form
a small table that is broadcast to the scan of all document windows; each hit is
verified word by word. Everything is DataFrame work inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import stored
from tributary.session import shared_root
from tributary.sources.tables import read_table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_WINDOWS = 2_000_000


def normalised_words(text: str | Column) -> Column:
    """Words of a text: runs of digits, letters a-z and non-ASCII characters, A-Z lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.coalesce(text, F.lit("")), upper, lower)
    return F.filter(F.split(plain, NOT_WORD), lambda w: w != "")


def windows(words: str, size: Column | int) -> Column:
    """Hashes of all runs of ``size`` consecutive words of the array column ``words``."""
    n = F.size(words) - size + 1
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda k: F.xxhash64(F.slice(words, k, size))))


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, words, n, hash) per distinct window of each item.

    An item shorter than ``size`` is one window; one without words has none.
    """
    split = items.select("item_id", normalised_words("text").alias("all")).where(F.size("all") > 0)
    split = split.withColumn("n", F.least(F.size("all"), F.lit(size)))
    return split.select(
        "item_id", "n", F.explode(F.transform(F.sequence(F.lit(1), F.size("all") - F.col("n") + 1), lambda k: F.slice("all", k, F.col("n")))).alias("words")
    ).distinct().withColumn("hash", F.xxhash64("words"))


def hits(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """(doc_id, text_hash, at, n, item_id) per verified occurrence; ``at`` is the first word's position from 0.

    The window table is broadcast if it is counted to be within
    MAX_BROADCAST_WINDOWS; a larger one is joined by shuffling.
    """
    shared_root(docs.sparkSession)
    wanted = benchmark_windows(items, size).checkpoint()
    lengths = [r.n for r in wanted.select("n").distinct().collect()]  # at most ``size``
    side = F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST_WINDOWS else wanted
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normalised_words("text").alias("found"))
    none = docs.select("doc_id", F.lit(0).cast("bigint").alias("text_hash"), F.lit(0).alias("at"), F.lit(0).alias("n")).limit(0)
    out = none.join(wanted.select("item_id").limit(0))
    for n in lengths:
        made = split.select("*", F.posexplode(windows("found", n)).alias("at", "hash"))
        met = made.join(side.where(F.col("n") == n), "hash").where(F.slice("found", F.col("at") + 1, n) == F.col("words"))
        out = out.unionAll(met.select("doc_id", "text_hash", "at", "n", "item_id"))
    return out


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """One row per document: n_words, n_hit, n_items, items_sha256, contaminated.

    ``docs`` (doc_id, text), ``items`` (item_id, text). ``n_hit`` counts words
    inside any occurrence, overlaps once. Null and wordless texts have no words
    and no hits; an empty benchmark hits nothing; wholly repeated rows each get
    the same figures. Other columns of either table are ignored.
    """
    found = stored(hits(docs, items, size))  # read twice below; documents are searched once
    key = ["doc_id", "text_hash"]
    places = found.select(*key, F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("word")).distinct()
    words = places.groupBy(*key).agg(F.count("*").alias("n_hit"))
    named = found.select(*key, F.col("item_id").cast("string").alias("item")).distinct().groupBy(*key).agg(
        F.count("*").alias("n_items"), F.array_join(F.array_sort(F.collect_list("item")), ",").alias("items")
    )
    named = named.toDF("id", "hash", "n_items", "items")
    met = words.join(named, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).drop("doc_id", "hash")
    every = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.size(normalised_words("text")).cast("bigint").alias("n_words")
    )
    return every.alias("e").join(
        met.alias("m"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("e.text_hash") == F.col("m.text_hash")), "left"
    ).select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, any others) that hold no window of ``items``."""
    found = hits(docs, items, size).select(F.col("doc_id").alias("hit_id"), "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(found["hit_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
