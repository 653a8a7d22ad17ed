"""Stored tables for lookups by key: plain Parquet in which one key's rows lie in one bucket folder.

The folders' name holds the number of buckets, so a reader needs only the path: it
works out the key's bucket, skips all other folders, and finds the key by the
sorted row groups inside.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import shared_root

BUCKET_OF = "_bucket_of_"


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def store_keyed(rows: DataFrame, path: str, key: str, order: Sequence[str], rows_per_file: int = 1_000_000) -> str:
    """Store ``rows`` at ``path`` for lookups by ``key``, sorted by ``order`` inside each file.

    Buckets follow the number of rows. A bucket that a frequent key makes large is
    written as several files by as many tasks.
    """
    shared_root(rows.sparkSession)
    rows = rows.checkpoint()  # counted first, then written
    buckets = max(1, -(-rows.count() // rows_per_file))
    name = f"{BUCKET_OF}{buckets}"
    placed = rows.withColumn(name, _bucket(F.col(key), buckets))
    files = placed.groupBy(name).agg(F.ceil(F.count("*") / rows_per_file).cast("int").alias("_files"))
    dealt = placed.join(files, name).withColumn("_file", F.pmod(F.xxhash64(*order), "_files")).drop("_files")
    dealt = dealt.repartition(max(buckets, 1), name, "_file").sortWithinPartitions(name, *order).drop("_file")
    dealt.write.partitionBy(name).parquet(path)
    return path


def read_keyed(spark: SparkSession, path: str, **key) -> DataFrame:
    """The table stored at ``path``, or only the rows of one ``key=value``, the column it was stored by.

    A lookup writes nothing and opens the files of one bucket. An unknown value gives no rows.
    """
    table = spark.read.parquet(path)
    name = next((c for c in table.columns if c.startswith(BUCKET_OF)), None)
    for column, value in key.items():
        typed = F.lit(value).cast(table.schema[column].dataType)
        table = table.where(F.col(column) == typed)
        if name:
            table = table.where(F.col(name) == _bucket(typed, int(re.sub(r"\D", "", name))))
    return table.drop(name) if name else table
