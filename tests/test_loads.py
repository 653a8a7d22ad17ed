"""Loads that have no single SQL answer: restarts, idempotence, estimates, graph depth."""

import math
import os
import random
import re

import duckdb
from pyspark.sql import functions as F

from tributary.plans import loads, reports, serving
from tributary.session import work_path
from tributary.sources.tables import read_table


def test_incremental_load_survives_a_stop(spark, root, con):
    log = read_table(spark, root, "log_events")
    base = work_path(spark, "restart-test")
    fact, ledger = f"{base}/fact", f"{base}/ledger"
    n1 = loads.incremental_load(spark, log, fact, ledger, files_per_step=5, stop_after_steps=1)
    # A half-written step: the next files' fact partitions exist, their ledger rows do not.
    nxt = sorted(r[0] for r in log.select("src_file").distinct().collect())[n1:n1 + 5]
    (log.where(F.col("src_file").isin(nxt) & (F.col("page") == "NextSong")).limit(3)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("src_file").parquet(fact))
    loads.incremental_load(spark, log, fact, ledger, files_per_step=5)
    assert loads.incremental_load(spark, log, fact, ledger, files_per_step=5) == 0
    got = spark.read.parquet(fact).count()
    want = con.execute("SELECT count(*) FROM log_events WHERE page = 'NextSong'").fetchone()[0]
    assert got == want
    assert spark.read.parquet(ledger).count() == spark.read.parquet(ledger).select("src_file").distinct().count()


def test_idempotent_append_looks_up_no_stored_play_again(spark, root, monkeypatch):
    match, looked_up = loads.match_plays, []

    def counting(new, index):
        looked_up.append(new.count())
        return match(new, index)

    monkeypatch.setattr(loads, "match_plays", counting)
    rows = loads.songplays_idempotent_append(spark, root).count()
    plays = read_table(spark, root, "log_events").where("page = 'NextSong'").count()
    assert rows <= sum(looked_up) <= plays and looked_up[2] == 0


def test_idempotent_append_one_row_per_key(spark, root, con):
    df = loads.songplays_idempotent_append(spark, root)
    want = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT sessionId, itemInSession, ts FROM log_events WHERE page = 'NextSong')"
    ).fetchone()[0]
    assert df.count() == want
    assert df.select("session_id", "item_in_session", "start_time").distinct().count() == want


def test_upsert_songs_whole_records(spark, root, con):
    got = {r.song_id: (r.title, r.artist_id, r.year, r.duration) for r in loads.upsert_batch_songs(spark, root).collect()}
    rows = con.execute("SELECT song_id, title, artist_id, year, duration FROM song_meta").fetchall()
    allowed = {}
    for sid, *rest in rows:
        allowed.setdefault(sid, set()).add(tuple(rest))
    assert set(got) == set(allowed)
    assert all(v in allowed[k] for k, v in got.items())


def test_upsert_songplays_serial_and_one_row_per_play(spark, root, con):
    df = loads.upsert_batch_songplays(spark, root)
    n = con.execute("SELECT count(*) FROM log_events WHERE page = 'NextSong'").fetchone()[0]
    ids = sorted(r[0] for r in df.select("songplay_id").collect())
    assert ids == list(range(1, n + 1))


def test_approx_listeners_within_bounds(spark, root):
    exact = {r.song_id: r.listeners for r in reports.song_plays_listeners(spark, root).collect()}
    approx = {r.song_id: r.listeners_approx for r in reports.approx_song_listeners(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        if v <= 10:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.1 * v


def test_listener_sketches_are_exact_when_small_and_stable(spark):
    sizes = [*range(1, 11), 60, 400, 3000, 20_000]
    rows = spark.createDataFrame([(k,) for k in sizes], "k long").select("k", F.explode(F.sequence(F.lit(1), "k")).alias("u"))
    rows = rows.select(F.concat(F.lit("s"), "k").alias("song_id"), (F.col("u") * 7919).cast("int").alias("user_id"), F.explode(F.array(F.lit(0), F.lit(1))).alias("again"))
    rows = rows.withColumn("start_time", F.timestamp_seconds(F.pmod(F.hash("user_id", "again"), F.lit(20)) * 86_400))
    rows = rows.unionByName(rows.where("song_id = 's3'").withColumn("user_id", F.lit(None).cast("int")))
    runs = []
    for parts in (1, 3, 16):
        days = reports.daily_listeners(rows.repartition(parts, F.rand(parts)))
        runs.append({r.song_id: (r.plays, r.listeners_approx) for r in reports.listeners_of_days(days).collect()})
    assert runs[0] == runs[1] == runs[2]
    for k in sizes:
        plays, found = runs[0][f"s{k}"]
        assert plays == (12 if k == 3 else 2 * k) and (found == k if k <= 10 else abs(found - k) <= 0.1 * k)
    one_day = reports.listeners_of_days(reports.daily_listeners(rows).where("day = '1970-01-05'"))
    exact = {r.song_id: r.n for r in rows.where("start_time = '1970-01-05'").groupBy("song_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert all(abs(r.listeners_approx - exact[r.song_id]) <= 0.1 * exact[r.song_id] for r in one_day.collect())


def test_serving_lookups_follow_tables(spark, root):
    t = serving.user_session_table(spark, root)
    top = t.groupBy("user_id", "session_id").count().orderBy(F.desc("count"), "user_id", "session_id").first()
    look = serving.user_session_lookup(spark, root)
    assert look.count() == top["count"]
    items = [r.item_in_session for r in look.collect()]
    assert items == sorted(items)
    assert serving.session_item_lookup(spark, root).count() == 1


def _planned_files(df):
    """Files the physical scan of ``df`` will open (after bucket and partition pruning)."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while "Scan" not in node.nodeName():
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        elif "QueryStage" in node.nodeName():
            node = node.plan()
        else:
            node = node.children().apply(0)
    return sum(len(p.files()) for p in node.inputRDDs().head().partitions())


def test_serving_point_lookups_read_one_bucket(spark, root):
    t = serving.session_item_table(spark, root)
    key = t.orderBy("session_id", "item_in_session").first()
    hit = serving.session_item_lookup(spark, root, key.session_id, key.item_in_session)
    assert hit.count() == 1
    assert _planned_files(hit) == 1

    u = serving.user_session_table(spark, root).orderBy("user_id", "session_id").first()
    assert _planned_files(serving.user_session_lookup(spark, root, u.user_id, u.session_id)) == 1

    title = serving.song_listeners_table(spark, root).orderBy("song_title").first().song_title
    assert _planned_files(serving.song_listeners_lookup(spark, root, title)) == 1


def _sessions_by_hand(rows, gap_ms):
    """Brute force: walk each user's plays in time order and cut at long gaps."""
    out = {}
    by_user = {}
    for r in rows:
        if r["page"] == "NextSong" and r["userId"] and r["userId"].strip() and r["ts"] is not None:
            by_user.setdefault(int(r["userId"].strip()), []).append(r)
    for u, rs in by_user.items():
        rs.sort(key=lambda r: r["ts"])
        seq, prev = 0, None
        for r in rs:
            if prev is None or r["ts"] - prev > gap_ms:
                seq += 1
            prev = r["ts"]
            s = out.setdefault((u, seq), [None, None, 0, set()])
            s[0] = r["ts"] if s[0] is None else min(s[0], r["ts"])
            s[1] = r["ts"] if s[1] is None else max(s[1], r["ts"])
            s[2] += 1
            if r["sessionId"] is not None:
                s[3].add(r["sessionId"])
    return {k: (v[0], v[1], v[2], len(v[3])) for k, v in out.items()}


def test_gap_sessions_match_brute_force(spark, tmp_path):
    from tributary.schemas import LOG_EVENT

    hour, gap = 3_600_000, reports.SESSION_GAP_MS
    t0 = 1_534_000_000_000 - 1_534_000_000_000 % hour  # an hour border
    # (userId, ts, sessionId, page, src_file): made-up plays covering gaps of exactly
    # 30 minutes, equal times, hour borders, empty hours, repeated rows and NULLs.
    spec = [
        ("7", t0 - 60_000, 1, "NextSong", "a"),
        ("7", t0 + 1_000, 1, "NextSong", "a"),
        ("7", t0 + 1_000, 2, "NextSong", "a"),
        ("7", t0 + 1_000 + gap, 2, "NextSong", "a"),
        ("7", t0 + 1_000 + gap, 2, "NextSong", "b"),
        ("7", t0 + 2_000 + 2 * gap, 3, "NextSong", "a"),
        ("7", t0 + 5 * hour, 3, "NextSong", "a"),
        ("7", t0 + 5 * hour + 10, 3, "Home", "a"),
        ("7", t0 + 6 * hour - 1, None, "NextSong", "a"),
        ("7", t0 + 6 * hour, 4, "NextSong", "a"),
        (" 8 ", t0 + 3 * hour, 9, "NextSong", "a"),
        ("8", t0 + 3 * hour + gap + 1, 9, "NextSong", "a"),
        ("8", None, 9, "NextSong", "a"),
        ("", t0, 5, "NextSong", "a"),
        (None, t0, 5, "NextSong", "a"),
    ]
    cols = [f.name for f in LOG_EVENT.fields]
    rows = []
    for u, ts, sid, page, src in spec:
        r = dict.fromkeys(cols)
        r.update(userId=u, ts=ts, sessionId=sid, page=page, level="free")
        rows.append((r, src))
    df = spark.createDataFrame([tuple(r[c] for c in cols) + (src,) for r, src in rows], LOG_EVENT.add("src_file", "string"))
    root = str(tmp_path)
    df.write.parquet(os.path.join(root, "log_events.parquet"))

    got = {
        (r.user_id, r.session_seq): (
            int(r.started_at.timestamp() * 1000), int(r.ended_at.timestamp() * 1000), r.plays, r.logged_sessions,
        )
        for r in reports.gap_sessions(spark, root).collect()
    }
    want = _sessions_by_hand([r for r, src in rows if src == "a"], gap)
    assert got == want
    assert sorted(k[1] for k in want if k[0] == 7) == [1, 2, 3, 4]


def test_lookups_hold_to_each_given_key(spark, root):
    t = serving.user_session_table(spark, root).toPandas()
    user = int(t.user_id.max())
    mine = t[t.user_id == user]
    sizes = mine.groupby("session_id").size()
    longest = int(sizes[sizes == sizes.max()].index.min())
    got = [r.song_title for r in serving.user_session_lookup(spark, root, user_id=user).collect()]
    assert got == list(mine[mine.session_id == longest].sort_values("item_in_session").song_title)
    items = serving.session_item_table(spark, root).toPandas()
    first = items[items.item_in_session == 3].sort_values("session_id").iloc[0]
    found = serving.session_item_lookup(spark, root, item_in_session=3).collect()
    assert [r.song_title for r in found] == [first.song_title]


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    from tributary.operators.sinks import write_parquet

    rows = spark.range(200_000).selectExpr("id", "uuid() as pad", "2024 as year")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_parquet(rows, f"{tmp_path}/t", ["year"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(list((tmp_path / "t" / "year=2024").glob("*.parquet"))) > 1
    assert spark.read.parquet(f"{tmp_path}/t").selectExpr("count(distinct id)").first()[0] == 200_000
