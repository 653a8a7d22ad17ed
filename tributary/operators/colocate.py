"""Fact and dimension stored side by side, so that joins on their key read both without a shuffle.

Both tables are bucketed by key and part. A frequent key has several parts: its fact
rows are spread over them and its dimension row is repeated in each, so one key
with half of all rows fills no bucket alone.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import stored

PART = "_part"
LEAST_BUCKETS = 8
PARTS_PER_BUCKET = 4


def store_colocated(
    spark: SparkSession, fact: DataFrame, dimension: DataFrame, key: str, path: str,
    order: Sequence[str] = (), rows_per_bucket: int = 2_000_000,
) -> tuple[DataFrame, DataFrame]:
    """Store ``fact`` and ``dimension`` below ``path``; join the returned tables on [key, PART].

    Rows are sorted by ``order``, or else by key, inside each bucket. The number of
    buckets follows the fact's size. A part holds at most about a quarter of a bucket's fair
    share of rows, so fewer than four keys a bucket have more than one part and are
    broadcast to both tables. A null key is spread like any other.
    """
    fact = stored(fact, "counted")  # counted first, then written
    total = fact.count()
    buckets = max(LEAST_BUCKETS, math.ceil(total / rows_per_bucket))
    share = max(1.0, total / buckets / PARTS_PER_BUCKET)
    frequent = fact.groupBy(F.col(key).alias("_key")).agg(F.ceil(F.count("*") / share).cast("int").alias("_parts"))
    frequent = F.broadcast(frequent.where("_parts > 1").checkpoint())

    def with_parts(rows: DataFrame) -> DataFrame:
        found = rows.join(frequent, rows[key].eqNullSafe(F.col("_key")), "left")
        return found.withColumn("_parts", F.coalesce("_parts", F.lit(1))).drop("_key")

    spread = with_parts(fact).withColumn(PART, F.pmod(F.xxhash64(*fact.columns), "_parts").cast("int"))
    repeated = with_parts(dimension).withColumn(PART, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    tables = []
    for name, rows in (("fact", spread), ("dimension", repeated)):
        table = f"{name}_{uuid.uuid4().hex}"
        sort = [c for c in order if c in rows.columns] or [key, PART]
        # Dealt as the buckets are, so each task writes one bucket's file.
        laid = rows.drop("_parts").repartition(buckets, key, PART).write.bucketBy(buckets, key, PART).sortBy(*sort)
        laid.option("path", f"{path}/{name}").saveAsTable(table)
        tables.append(spark.table(table))
    return tables[0], tables[1]
