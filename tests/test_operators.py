"""Operators on small hand-made rows, checked against plain Python replays."""

import random

import pytest
from pyspark.sql import functions as F

from tributary.operators.dedupe import distinct_except
from tributary.operators.match import catalogue_index, match_plays
from tributary.operators.sinks import append_new_keys, in_partitions_of, load_dimension
from tributary.operators.upsert import first_per_key, insert_or_ignore, update_latest
from tributary.session import work_path


def test_distinct_except_ignores_column(spark):
    df = spark.createDataFrame(
        [(1, "a", "f1"), (1, "a", "f2"), (1, None, "f1"), (1, None, "f3"), (2, "a", "f1")],
        "k int, v string, src string",
    )
    assert distinct_except(df, ["src"]).count() == 3


def test_catalogue_match_never_multiplies(spark):
    songs = spark.createDataFrame(
        [("S2", "A1", "t", "x", 1.5), ("S1", "A9", "t", "x", 1.5), ("S3", "A1", "t", "x", 2.0)],
        "song_id string, artist_id string, title string, artist_name string, duration double",
    )
    plays = spark.createDataFrame(
        [("t", "x", 1.5), ("t", "x", 1.5), ("t", "X", 1.5), ("t", "x", None)],
        "song string, artist string, length double",
    )
    got = [(r.song_id, r.artist_id) for r in match_plays(plays, catalogue_index(songs)).collect()]
    assert sorted(got, key=str) == sorted([("S1", "A9"), ("S1", "A9"), (None, None), (None, None)], key=str)


def test_update_latest_batches_equal_one_load(spark):
    # (user, name, level, order); level changes, names fixed by the first row
    rows = [(u, f"n{u}-{o}", random.choice(["free", "paid"]), o) for o in range(60) for u in range(5) if random.random() < 0.7]
    df = spark.createDataFrame(rows, "user_id int, name string, level string, o int")
    order = F.col("o")
    whole = update_latest(None, df, ["user_id"], ["name"], ["level"], order)
    first = update_latest(None, df.where("o < 30"), ["user_id"], ["name"], ["level"], order)
    both = update_latest(first, df.where("o >= 30"), ["user_id"], ["name"], ["level"], order)
    replay = {}
    for u, name, level, o in sorted(rows, key=lambda r: r[3]):
        replay.setdefault(u, [name, level])[1] = level
    expect = sorted((u, v[0], v[1]) for u, v in replay.items())
    assert sorted(tuple(r) for r in whole.collect()) == expect
    assert sorted(tuple(r) for r in both.select("user_id", "name", "level").collect()) == expect


def test_insert_or_ignore_keeps_existing(spark):
    a = spark.createDataFrame([("s1", "old")], "k string, v string")
    b = first_per_key(spark.createDataFrame([("s1", "new"), ("s2", "b"), ("s2", "a")], "k string, v string"), ["k"], ["v"], F.col("v"))
    got = sorted(tuple(r) for r in insert_or_ignore(a, b, ["k"]).collect())
    assert got == [("s1", "old"), ("s2", "a")]


def test_append_new_keys_twice(spark):
    path = work_path(spark, "append-test")
    b = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    assert append_new_keys(spark, b, path, ["k"]) == 2
    assert append_new_keys(spark, b, path, ["k"]) == 0
    assert spark.read.parquet(path).count() == 2


def test_append_completes_rows_with_new_keys_only(spark):
    path = work_path(spark, "append-complete-test")
    rows = spark.createDataFrame([(1, None), (1, None), (None, 1), (None, 1), (None, None), (2, 2)], "a int, b int")
    seen = []

    def complete(new):
        seen.append(sorted(map(tuple, new.collect()), key=str))
        return new.withColumn("c", F.lit("x"))

    for batch, added in ((rows.where("false"), 0), (rows.where("a = 1"), 1), (rows, 3), (rows, 0), (rows.where("false"), 0)):
        assert append_new_keys(spark, batch, path, ["a", "b"], complete=complete) == added
    assert seen == [[], [(1, None)] * 2, [(2, 2), (None, 1), (None, 1), (None, None)], [], []]
    assert {(r.a, r.b, r.c) for r in spark.read.parquet(path).collect()} == {(1, None, "x"), (None, 1, "x"), (None, None, "x"), (2, 2, "x")}


def test_load_dimension_modes(spark):
    path = work_path(spark, "dim-test")
    df = spark.createDataFrame([(1,), (2,)], "k int")
    load_dimension(df, path, "append")
    load_dimension(df, path, "append")
    assert spark.read.parquet(path).count() == 4
    with pytest.raises(ValueError):
        load_dimension(df, path, "delete-load")
    assert spark.read.parquet(path).count() == 4
    load_dimension(df, path, "truncate")
    assert spark.read.parquet(path).count() == 2


def test_append_reads_only_touched_partitions_and_knows_null_ones(spark, tmp_path):
    path = str(tmp_path / "months")
    rows = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "k int, month int")
    assert append_new_keys(spark, rows, path, ["k"], ["month"]) == 3
    assert append_new_keys(spark, rows, path, ["k"], ["month"]) == 0
    stored = spark.read.parquet(path)
    found = in_partitions_of(stored, rows.where("k = 2"), ["month"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(month" in plan
    assert [r.k for r in found.collect()] == [2]
    assert in_partitions_of(stored, rows.where("false"), ["month"]).count() == 0


def test_log_rows_are_compared_after_their_shuffle_only(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, None, "b"), (2, "x", "a")], "n int, t string, src_file string")
    once = distinct_except(rows, ["src_file"])
    assert sorted(r.n for r in once.collect()) == [1, 2]
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]  # no task holds the rows of its files
