"""Upsert operators against a plain Python replay of the same rows (property tests)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators.upsert import first_per_key, insert_or_ignore, last_write_wins, update_latest

ROWS = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", None]), st.sampled_from(["free", "paid"])),
    min_size=1, max_size=25,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    # position in the list is the load order (unique, so no ties)
    return spark.createDataFrame([(k, n, lv, i) for i, (k, n, lv) in enumerate(rows)], "k int, n string, lv string, o int")


@SETTINGS
@given(rows=ROWS)
def test_last_write_wins(spark, rows):
    got = sorted(tuple(r) for r in last_write_wins(frame(spark, rows), ["k"], ["n", "lv"], F.col("o")).collect())
    replay = {}
    for k, n, lv in rows:
        replay[k] = (n, lv)
    assert got == sorted((k, *v) for k, v in replay.items())


@SETTINGS
@given(rows=ROWS, cut=st.integers(0, 25))
def test_insert_or_ignore_in_two_batches(spark, rows, cut):
    df = frame(spark, rows)
    first = first_per_key(df.where(F.col("o") < cut), ["k"], ["n", "lv"], F.col("o"))
    second = first_per_key(df.where(F.col("o") >= cut), ["k"], ["n", "lv"], F.col("o"))
    table = insert_or_ignore(insert_or_ignore(None, first, ["k"]), second, ["k"])
    replay = {}
    for k, n, lv in rows:
        replay.setdefault(k, (n, lv))
    assert sorted(tuple(r) for r in table.collect()) == sorted((k, *v) for k, v in replay.items())


@SETTINGS
@given(rows=ROWS, cut=st.integers(0, 25))
def test_update_latest_in_two_batches(spark, rows, cut):
    df = frame(spark, rows)
    order = F.col("o")
    a = update_latest(None, df.where(order < cut), ["k"], ["n"], ["lv"], order)
    b = update_latest(a, df.where(order >= cut), ["k"], ["n"], ["lv"], order)
    replay = {}
    for k, n, lv in rows:
        replay[k] = (replay.get(k, (n, None))[0], lv)
    assert sorted(tuple(r) for r in b.select("k", "n", "lv").collect()) == sorted((k, *v) for k, v in replay.items())
