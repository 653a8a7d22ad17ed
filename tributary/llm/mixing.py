"""Mixing text sources to target weights by Sainte-Laguë apportionment.

Every source is laid out as one stream of words in seeded order and cut into blocks
of equally many words. Blocks are the seats: sources win them by the highest
quotients of their targets, then shards within a source by those of their blocks.
A shard fills its quota with blocks drawn by seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.components import stored
from tributary.sources.tables import read_table


def word_count(text: str | Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source_size, weight, any others) with a ``target`` each.

    The targets are in proportion to the weights and sum up to ``share`` of all
    sizes. None exceeds ``most`` times its source's size; what that leaves over goes
    to the others by weight. Each pass caps at least one more source and needs two sums.
    """
    if share > most:
        raise ValueError("share must not exceed most")
    cap = F.col("source_size") * F.lit(float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(rate)
        used, weight, n = sources.agg(
            F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight").cast("double"))), F.count(F.when(full, 1))
        ).first()
        if n == capped or not weight:
            break
        rate, capped = (total * share - (used or 0.0)) / weight, n
    return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * F.lit(rate)))


def apportioned(parties: DataFrame, group: str, party: str, votes: str) -> DataFrame:
    """``parties`` with ``quota``, the seats each wins of its group's ``seats`` by Sainte-Laguë.

    A party's k-th seat has the quotient votes / (2k - 1); the highest quotients of the
    group win, ties by party. Only seats near the edge are ranked, about three a
    party: surely won are those above the largest quotient the last seat can have.
    """
    all_votes = F.sum(votes).over(Window.partitionBy(group))
    n = F.count("*").over(Window.partitionBy(group))
    exact = F.col(votes) * F.col("seats") / F.nullif(all_votes, F.lit(0))
    # Seats by plain rounding at a given divisor differ from votes / divisor by at most a half each.
    margin = F.col(votes) * (n / 2 + 1) / F.nullif(all_votes, F.lit(0))
    edged = parties.withColumn("sure", F.greatest(F.floor(exact - margin - 0.5), F.lit(0))).withColumn(
        "possible", F.ceil(exact + margin + 0.5)
    )
    open_seats = F.col("seats") - F.sum("sure").over(Window.partitionBy(group))
    edge = edged.withColumn("open", open_seats).select(
        group, party, "open", (F.col(votes) * 1.0).alias("v"), F.explode(F.sequence(F.col("sure") + 1, F.greatest("possible", F.col("sure") + 1))).alias("seat")
    )
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc(F.col("v") / (2 * F.col("seat") - 1)), "seat", party))
    won = edge.where("v > 0").withColumn("rank", rank).where("rank <= open").groupBy(group, party).agg(F.count("*").alias("more"))
    same = F.col(f"e.{group}").eqNullSafe(F.col(f"w.{group}")) & F.col(f"e.{party}").eqNullSafe(F.col(f"w.{party}"))
    return edged.alias("e").join(won.alias("w"), same, "left").select(
        *[f"e.{c}" for c in parties.columns], (F.col("sure") + F.coalesce("more", F.lit(0))).alias("quota")
    )


def mix(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 1.0, blocks: int = 100_000, shards: int = 256, seed: int = 0
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) per row of ``docs`` (doc_id, text, source).

    ``weights``: source, weight (positive); rows of sources without one are left out; null is
    a source like any other. ``share``: words of the mix over all words; ``most``:
    how often a source may be repeated. The mix is made of about ``blocks`` blocks, so
    a source's ``taken`` words stay within about two blocks of its ``target``. A block
    may begin or end inside a document. Sources are few enough to be ranked in one
    task; documents of one source are spread over ``shards``. The result depends only
    on the rows and ``seed``; equal rows are documents of their own, texts without
    words take nothing, no documents give an empty table, other columns are ignored.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    sized = stored(sized.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)).cast("int")))
    parts = stored(sized.groupBy("source", "shard").agg(F.sum("size").alias("words")))
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    given = weights.select(F.col("source").alias("named"), "weight").where("weight > 0")
    sources = sources.join(given, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sources = sources.withColumn("id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sources = stored(targets(stored(sources), share, most))
    wanted = sources.agg(F.sum("target")).first()[0] or 0.0
    length = max(1, round(wanted / blocks))

    seats = sources.withColumn("seats", F.lit(round(wanted / length))).withColumn("all", F.lit(0))
    n_blocks = F.ceil(F.col("source_size") / length)
    quotas = apportioned(seats, "all", "id", "target").select(
        "source", "id", "source_size", "target", F.least("quota", n_blocks * F.lit(float(most))).cast("bigint").alias("seats")
    )

    # A shard's words follow those of the source's earlier shards; a block belongs to the shard it begins in.
    earlier = Window.partitionBy("id").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    known = quotas.withColumnRenamed("source", "named")
    parts = parts.join(known, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    parts = parts.withColumn("end", F.sum("words").over(earlier)).withColumn("begin", F.col("end") - F.col("words"))
    first, after = F.ceil(F.col("begin") / length), F.ceil(F.col("end") / length)
    parts = stored(parts.withColumn("first", first).withColumn("blocks", after - first))
    filled = apportioned(parts, "id", "shard", "blocks").where("blocks > 0")
    drawn = filled.select(
        "id", "shard", "quota", "blocks", F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)).alias("block")
    )
    by_seed = Window.partitionBy("id", "shard").orderBy(F.xxhash64(F.lit(seed), "id", "block"), "block")
    times = F.floor(F.col("quota") / F.col("blocks")) + (F.row_number().over(by_seed) <= F.col("quota") % F.col("blocks")).cast("int")
    drawn = drawn.select("id", "block", times.alias("times"))
    before = F.sum("times").over(Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("times")
    drawn = stored(drawn.withColumn("before", before * length))

    # Words the mix takes of a document: those it takes up to its end, less those up to its begin.
    along = Window.partitionBy("id", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    places = parts.select("id", "source_size", "target", "begin", F.col("source").alias("named"), F.col("shard").alias("part"))
    rows = sized.join(places, F.col("source").eqNullSafe(F.col("named")) & (F.col("shard") == F.col("part")))
    rows = rows.withColumn("end", F.col("begin") + F.sum("size").over(along))
    for edge, at in (("to", F.col("end")), ("from", F.col("end") - F.col("size"))):
        block = F.floor((at - 1) / length)  # the block of the last word before the edge
        side = drawn.toDF("of", "b", "times", "before")
        rows = rows.withColumn("at", at).withColumn("block", block).join(
            side, (F.col("of") == F.col("id")) & (F.col("b") == F.col("block")), "left"
        ).withColumn(edge, F.coalesce(F.col("before") + F.col("times") * (F.col("at") - F.col("block") * length), F.lit(0)))
        rows = rows.drop("of", "b", "times", "before", "at", "block")
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("to") - F.col("from")).cast("bigint").alias("taken"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to 150% of their words, no source more than twice; sources weigh 5, 2, 1 in turn."""
    docs = read_table(spark, root, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (5, 2, 1))), place % 3 + 1).alias("weight"))
    return mix(docs, weights, share=1.5, most=2.0).drop("source")
