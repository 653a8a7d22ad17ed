"""Upserts expressed as set operations (no per-row statements).

* insert-or-ignore: the first row of a key wins, existing keys never change;
* update-one-column: names from the first row, one column from the latest;
* last-write-wins: the latest row of a key replaces earlier ones.

Each reduces a batch with one partial aggregate per key (min_by / max_by over
a load-order struct), then merges with the existing table by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(batch: DataFrame, key: Sequence[str], values: Sequence[str], order: Column) -> DataFrame:
    """One row per key: all ``values`` from the single row smallest by ``order``."""
    best = batch.groupBy(*key).agg(F.min_by(F.struct(*values), order).alias("_v"))
    return best.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def insert_or_ignore(existing: DataFrame | None, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Existing rows unchanged; batch rows added only for keys not yet present.

    ``batch`` must hold one row per key (see ``first_per_key``).
    """
    if existing is None:
        return batch
    new = batch.join(existing.select(*key), list(key), "left_anti")
    return existing.unionByName(new)


def update_latest(
    existing: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    keep_first: Sequence[str],
    take_latest: Sequence[str],
    order: Column,
) -> DataFrame:
    """Per key: ``keep_first`` columns from the first row ever seen (insert, then
    ignore), ``take_latest`` columns from the latest row (update on conflict).

    Applying batches in load order gives the same table as one load.
    """
    reduced = batch.groupBy(*key).agg(
        F.min_by(F.struct(*keep_first), order).alias("_f"),
        F.max_by(F.struct(*take_latest), order).alias("_l"),
    ).select(
        *key,
        *[F.col(f"_f.{c}").alias(c) for c in keep_first],
        *[F.col(f"_l.{c}").alias(c) for c in take_latest],
    )
    if existing is None:
        return reduced
    e = existing.withColumn("_in_e", F.lit(True)).alias("e")
    n = reduced.withColumn("_in_n", F.lit(True)).alias("n")
    j = e.join(n, list(key), "full_outer")
    in_e = F.col("e._in_e").isNotNull()
    in_n = F.col("n._in_n").isNotNull()
    cols = [*key]
    for c in keep_first:
        cols.append(F.when(in_e, F.col(f"e.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
    for c in take_latest:
        cols.append(F.when(in_n, F.col(f"n.{c}")).otherwise(F.col(f"e.{c}")).alias(c))
    return j.select(*cols)


def last_write_wins(batch: DataFrame, key: Sequence[str], values: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the values of the row greatest by ``order``."""
    latest = batch.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])
