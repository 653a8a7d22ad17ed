"""Packing token sequences to full length by bulk-synchronous best fit.

Documents are range-sorted by length, so equal lengths form a run, and a rank
names one document of a run; open sequences with equal gaps form runs too. A
sweep goes through the runs from the longest down. Each run takes its successor,
the run of the smallest gaps that still hold it; where more documents than gaps
meet, the first by rank take them and the rest go on to the next successor; the
gaps shrink and the sweep goes on until every run is placed. A length lies
between 1 and the capacity, so the sweep handles at most ``capacity`` runs
whatever the number of documents, and it places them as sequential best-fit
decreasing would. Ranks and the placing of rows are distributed.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.llm.tokens import encoder, slices, tokenizer_path
from tributary.session import shared_root
from tributary.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def sweep(lengths: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int]]]:
    """Place runs of equal lengths; per length: (first rank, first sequence, offset) in rank order."""
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs (first sequence, count)
    sizes: list[int] = []  # gaps in use, ascending
    placed: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    opened = 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not gaps[gap]:
                bisect.insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:  # new sequences, as many as needed
                gap, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            # Best fit fills a sequence as far as the run goes before it turns to the next.
            each = min(gap // length, left)
            filled = min(left // each, count)
            for k in range(each):
                placed[length].append((rank + k * filled, first, capacity - gap + k * length))
            leave(gap - each * length, first, filled)
            leave(gap, first + filled, count - filled)
            rank, left = rank + each * filled, left - each * filled
    return dict(placed)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length from 1 to ``capacity``, any others).

    Ties are broken by doc_id and piece; repeated rows are packed as often as
    they come. Columns named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    shared_root(spark)
    # A length may hold most rows: ranks are counted within salted parts of a run, then shifted.
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    keys = ["doc_id", "piece", "length"]
    others = F.struct(*(c for c in columns if c not in keys)).alias("others")  # so that none clashes with a column made here
    pieces = pieces.select(*keys, others, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).cast("int").alias("salt")).checkpoint()
    parts = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(within) - 1)
        .join(shifts, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("shift")).drop("shift", "salt")
    )
    runs = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placed = {k: np.array(v, dtype="<i8").T for k, v in sweep(runs, capacity).items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        out = np.zeros((2, len(length)), dtype="<i8")
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for one in np.unique(lengths):
            mine = lengths == one
            firsts, sequences, offsets = placed[one]
            k = np.searchsorted(firsts, ranks[mine], side="right") - 1
            out[0, mine], out[1, mine] = sequences[k] + ranks[mine] - firsts[k], offsets[k]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    return ranked.withColumn("at", place("length", "rank")).select(
        *(c if c in keys else F.col("others")[c].alias(c) for c in columns), "at.sequence_id", "at.offset"
    )


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut documents (doc_id, text) into pieces of at most ``capacity`` ids, the end id included.

    Only longer documents are cut. Null text is empty: its piece is the end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        for batch in batches:
            rows = []
            ids = (b for part in slices(batch["text"]) for b in encoder(tokenizer, False).encode(part))
            for doc, found in zip(batch["doc_id"].to_pylist(), ids):
                found += end
                for piece, at in enumerate(range(0, len(found), 4 * capacity)):
                    part = found[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces placed in sequences of at most 2048 ids."""
    return pack(token_pieces(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json")))
