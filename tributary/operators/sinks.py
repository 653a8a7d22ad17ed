"""Table writers and physical layouts.

Writers return the path they wrote, and ``read_back`` reads it with the
declared schema, so a job's result is the stored table, not the lazy plan.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_, or_

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.operators.merge import path_exists
from tributary.session import stored

LOAD_MODES = ("append", "truncate")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    many_folders: bool = False,
) -> str:
    """Write Parquet, optionally partitioned by columns.

    Rows are first clustered by the partition columns, so each output folder
    gets files from few tasks instead of one file per task and folder. A folder
    above the advisory partition size is shared out among several tasks.

    With ``many_folders`` making the folders is the work, however few rows they hold: they
    are dealt among all shuffle partitions, and each task moves its own into place. On a
    mounted disk tasks write the files there themselves (``_write_mounted``).
    """
    w = df
    if partition_by and many_folders:
        w = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
        folder = _mounted_folder(df.sparkSession, path)
        if folder:
            _write_mounted(w, path, folder, partition_by, mode)
            return path
    elif partition_by:
        w = df.hint("rebalance", *map(F.col, partition_by))
    writer = w.write.mode(mode)
    if many_folders:
        writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The plain folder name of ``path`` if it lies on a disk that is mounted everywhere, else None."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(folder).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def _write_mounted(df: DataFrame, path: str, folder: str, partition_by: Sequence[str], mode: str) -> None:
    """Write Parquet into one folder per value of ``partition_by``, named as Spark names them.

    Hadoop starts a process for the permissions of every file and folder on a mounted disk,
    which takes far longer than writing a few rows. A task that runs again writes the same
    files again. Spark clears the table before and marks it complete at the end.
    """
    columns = [c for c in df.columns if c not in partition_by]
    file = uuid.uuid4().hex

    def name(values: tuple) -> str:
        escaped = (re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", v) if v else "__HIVE_DEFAULT_PARTITION__" for v in values)
        return "/".join(f"{c}={v}" for c, v in zip(partition_by, escaped))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.parquet import ParquetWriter

        part = f"part-{TaskContext.get().partitionId():05d}-{file}.parquet"
        current = out = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            values = list(zip(*(rows[f"_folder{k}"].to_pylist() for k in range(len(partition_by)))))
            starts = [k for k, v in enumerate(values) if k == 0 or v != values[k - 1]]
            for start, end in zip(starts, [*starts[1:], len(values)]):
                if out is None or values[start] != current:
                    if out:
                        out.close()
                    current = values[start]
                    os.makedirs(f"{folder}/{name(current)}", exist_ok=True)
                    out = ParquetWriter(f"{folder}/{name(current)}/{part}", rows.select(columns).schema)
                out.write_table(rows.select(columns).slice(start, end - start))
        if out:
            out.close()
        yield from ()

    nothing = df.limit(0)
    unmarked = nothing.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.mode(mode).partitionBy(*partition_by).parquet(path)
    names = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(f"_folder{k}") for k, c in enumerate(partition_by)]
    df.select(*columns, *names).sortWithinPartitions(*(f"_folder{k}" for k in range(len(partition_by)))).mapInArrow(write, "done int").count()
    nothing.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a written Parquet table (partition columns restored)."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def write_sorted(df: DataFrame, path: str, key: str, partitions: int | None = None) -> str:
    """Range-partition and sort on ``key`` before writing (sort-key layout).

    Each file then covers a narrow key range and Parquet min/max statistics let
    range filters skip whole files and row groups.
    """
    laid = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    laid.sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return path


def write_quoted_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """CSV with a header line and every field quoted.

    With ``single_file`` one task writes all rows; reading and parsing stay spread.
    """
    w = df.repartition(1) if single_file else df
    (
        w.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def load_dimension(df: DataFrame, path: str, mode: str) -> str:
    """Load a dimension in mode 'append' (add rows) or 'truncate' (clear, then insert).

    Any other mode raises before anything is written.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    df.write.mode("append" if mode == "append" else "overwrite").parquet(path)
    return path


def in_partitions_of(table: DataFrame, batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``table`` in the partitions that ``batch`` touches; other folders are not read.

    Only the batch's distinct partition values come to the driver.
    """
    if not columns:
        return table
    values = batch.select(*columns).distinct().collect()
    touched = [reduce(and_, (F.col(c).eqNullSafe(F.lit(v[c])) for c in columns)) for v in values]
    return table.where(reduce(or_, touched, F.lit(False)))


def append_new_keys(
    spark: SparkSession, batch: DataFrame, path: str, key: Sequence[str],
    partition_by: Sequence[str] = (), complete: Callable[[DataFrame], DataFrame] = lambda new: new,
) -> int:
    """Append only rows whose key is not yet in the table at ``path``.

    The batch is anti-joined with the stored keys and the rest is reduced to one row
    per key; reloading an overlapping batch appends nothing twice. ``complete`` adds
    to rows with new keys what only they need, such as lookups in other tables. Returns
    the number of appended rows. With ``partition_by``, which must follow from the key,
    only the partitions that the batch touches are read.
    """
    if path_exists(spark, path):
        known = in_partitions_of(spark.read.parquet(path), batch, partition_by).select(*key)
        batch = batch.join(known, reduce(and_, (batch[k].eqNullSafe(known[k]) for k in key)), "left_anti")
    written = Observation()
    # Fixed before appending: the anti join reads the same table.
    new = stored(complete(batch).dropDuplicates(list(key)).observe(written, F.count("*").alias("rows")), "new")
    n = written.get["rows"]
    if n:
        write_parquet(new, path, partition_by, mode="append")
    return n
