"""Incremental loads of the star schema: upserting batch loads, idempotent
appends, a ledger-driven file-by-file load that survives restarts, dense ids,
and layouts for co-located joins and time-range scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.common import user_id
from tributary.operators.colocate import PART, store_colocated
from tributary.operators.keys import dense_ids
from tributary.operators.match import catalogue_index, match_plays
from tributary.operators.merge import path_exists
from tributary.operators.sinks import append_new_keys, read_back, write_parquet, write_sorted
from tributary.operators.upsert import first_per_key, insert_or_ignore, update_latest
from tributary.plans import lake
from tributary.plans.log import PLAY_PAGE, plays
from tributary.session import shared_root, use_utc, work_path
from tributary.sources.tables import read_table

FIRST_BATCH_END = dt.date(2024, 4, 30)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, root, "log_events"), read_table(spark, root, "song_meta")


def file_date(col: str = "src_file") -> F.Column:
    """The YYYY-MM-DD date in a daily log file's name."""
    return F.to_date(F.regexp_extract(col, r"(\d{4}-\d{2}-\d{2})", 1))


def load_order() -> F.Column:
    """Load order of log rows: file, then ts, session, item."""
    return F.struct("src_file", "ts", "sessionId", "itemInSession")


def split_batches(log: DataFrame, end: dt.date = FIRST_BATCH_END) -> list[DataFrame]:
    """Files dated up to ``end``, then the rest (partition-prunable on src_file)."""
    d = file_date()
    return [log.where(d <= F.lit(end)), log.where(d > F.lit(end))]


def _persist(spark: SparkSession, df: DataFrame, base: str, version: int) -> DataFrame:
    """Write a table version to its own path (never overwrite what is being read)."""
    return read_back(spark, write_parquet(df, f"{base}/v{version}"))


# ----------------------------------------------------------- upserts

USER_NAME_COLUMNS = ["first_name", "last_name", "gender"]


def user_batch(log: DataFrame) -> DataFrame:
    """Rows of the users upsert: NextSong rows with an integer user id."""
    return log.where(F.col("page") == PLAY_PAGE).select(
        user_id("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level", "src_file", "ts", "sessionId", "itemInSession",
    ).where(F.col("user_id").isNotNull())


def upsert_users(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Names and gender from a user's first row, level from the latest row."""
    return update_latest(existing, batch, ["user_id"], USER_NAME_COLUMNS, ["level"], load_order())


def upsert_batch_users(spark: SparkSession, root: str) -> DataFrame:
    """Users loaded in two file batches against the kept table."""
    log, _ = _inputs(spark, root)
    base = work_path(spark, "upsert-users")
    table = None
    for i, b in enumerate(split_batches(log)):
        table = _persist(spark, upsert_users(table, user_batch(b)), base, i)
    return table.select("user_id", *USER_NAME_COLUMNS, "level")


SONG_COLUMNS = ["title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["name", "location", "latitude", "longitude"]


def song_rows(song_meta: DataFrame) -> DataFrame:
    """First record per song_id (a whole record, never mixed)."""
    s = song_meta.where(F.col("song_id").isNotNull())
    return first_per_key(s, ["song_id"], SONG_COLUMNS, F.struct(*SONG_COLUMNS))


def artist_rows(song_meta: DataFrame) -> DataFrame:
    """First record per artist_id (a whole record, never mixed)."""
    a = song_meta.where(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return first_per_key(a, ["artist_id"], ARTIST_COLUMNS, F.struct(*ARTIST_COLUMNS))


def upsert_batch_songs(spark: SparkSession, root: str) -> DataFrame:
    """Insert-or-ignore songs; loading the catalogue again changes nothing."""
    _, songs = _inputs(spark, root)
    base = work_path(spark, "upsert-songs")
    table = _persist(spark, insert_or_ignore(None, song_rows(songs), ["song_id"]), base, 0)
    table = _persist(spark, insert_or_ignore(table, song_rows(songs), ["song_id"]), base, 1)
    return table.select("song_id", *SONG_COLUMNS)


def upsert_batch_artists(spark: SparkSession, root: str) -> DataFrame:
    """Insert-or-ignore artists; a later batch never changes an existing artist."""
    _, songs = _inputs(spark, root)
    base = work_path(spark, "upsert-artists")
    table = _persist(spark, insert_or_ignore(None, artist_rows(songs), ["artist_id"]), base, 0)
    table = _persist(spark, insert_or_ignore(table, artist_rows(songs), ["artist_id"]), base, 1)
    return table.select("artist_id", *ARTIST_COLUMNS)


def upsert_batch_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Fact of the upserting job: songs and artists first, then plays with serial ids.

    Every NextSong row is a play (no dedupe); each gets at most one catalogue
    match and songplay_id 1..n in load order; time rows are inserted or
    ignored per start_time.
    """
    log, songs = _inputs(spark, root)
    base = work_path(spark, "upsert-plays")
    _persist(spark, song_rows(songs), f"{base}/songs", 0)
    _persist(spark, artist_rows(songs), f"{base}/artists", 0)
    p = plays(log, dedupe=False)
    m = match_plays(p, catalogue_index(songs))
    rows = m.select(
        "src_file", "ts", "sessionId", "itemInSession",
        "start_time", "user_id", "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )
    ided = dense_ids(rows, ["src_file", "ts", "sessionId", "itemInSession"], id_col="songplay_id", start=1)
    fact = ided.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
        "session_id", "location", "user_agent",
    )
    out = _persist(spark, fact, f"{base}/songplays", 0)
    times = insert_or_ignore(None, lake.time_dim(out), ["start_time"])
    _persist(spark, times, f"{base}/time", 0)
    return out



FILE_ORDER_STAR_LOAD_SQL = """
WITH s AS (
  SELECT song_id, title, artist_id, duration FROM song_files WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file) = 1
), a AS (
  SELECT artist_id, artist_name FROM song_files WHERE artist_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY src_file) = 1
), idx AS (
  SELECT title, artist_name, duration, min({'s': song_id, 'a': artist_id}) AS best FROM s JOIN a USING (artist_id) GROUP BY ALL
)
SELECT make_timestamp(ts * 1000) AS start_time, TRY_CAST(trim(userId) AS INTEGER) AS user_id, level,
       best.s AS song_id, best.a AS artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM log_events LEFT JOIN idx ON song = title AND artist = artist_name AND length = duration
WHERE page = 'NextSong'"""


def loaded_catalogue(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Loaded songs joined to loaded artists, with the columns that plays are matched on."""
    return songs.join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")


def load_song_files(spark: SparkSession, files: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Songs and artists written from ``files``; the first file of a key, in name order, sets its row.

    Tables that an earlier load left below ``base`` keep their rows: only new keys are added.
    """
    artist = files.select(
        "src_file", "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    )
    out = []
    for name, key, rows, columns in (("songs", "song_id", files, SONG_COLUMNS), ("artists", "artist_id", artist, ARTIST_COLUMNS)):
        path = f"{base}/{name}"
        first = first_per_key(rows.where(F.col(key).isNotNull()), [key], columns, F.col("src_file"))
        if path_exists(spark, path):
            first = first.join(spark.read.parquet(path).select(key), key, "left_anti")
        out.append(read_back(spark, write_parquet(first, path, mode="append")))
    return out[0], out[1]


def file_order_star_load(spark: SparkSession, root: str) -> DataFrame:
    """The whole upserting load: song files in name order, then the log against the loaded tables.

    A title, length or name that only a key's later files carry matches nothing.
    Users and times are written beside the fact.
    """
    log, _ = _inputs(spark, root)
    base = work_path(spark, "file-order")
    songs, artists = load_song_files(spark, read_table(spark, root, "song_files"), base)
    write_parquet(upsert_users(None, user_batch(log)), f"{base}/users")
    found = match_plays(plays(log, dedupe=False), catalogue_index(loaded_catalogue(songs, artists)))
    fact = read_back(spark, write_parquet(found.select(
        "start_time", "user_id", "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"),
    ), f"{base}/songplays"))
    write_parquet(lake.time_dim(fact), f"{base}/time")
    return fact


# ------------------------------------------------------- idempotent append

PLAY_KEY = ["session_id", "item_in_session", "start_time"]


def play_month() -> dict[str, F.Column]:
    """The month partition columns of a play."""
    return {"year": F.year("start_time"), "month": F.month("start_time")}


def keyed_plays(log: DataFrame) -> DataFrame:
    """NextSong rows with the play key and month partition columns, not yet matched."""
    return plays(log, dedupe=False).select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "start_time", "user_id", "level", "song", "artist", "length", "location",
        F.col("userAgent").alias("user_agent"),
    ).withColumns(play_month())


def songplays_idempotent_append(spark: SparkSession, root: str) -> DataFrame:
    """Append three overlapping batches; only keys absent from the target are added.

    Plays that the target already holds are not looked up in the catalogue again.
    """
    log, songs = _inputs(spark, root)
    path = work_path(spark, "idempotent-fact")
    first, _ = split_batches(log)

    def matched(new: DataFrame) -> DataFrame:
        found = match_plays(new, catalogue_index(songs)).drop("song", "artist", "length")
        return found.withColumns(play_month())  # worked out anew, so that the joins need not carry it

    for batch in (first, log, log):
        append_new_keys(spark, keyed_plays(batch), path, PLAY_KEY, ["year", "month"], complete=matched)
    return spark.read.parquet(path).select(*PLAY_KEY, "user_id", "level", "song_id", "artist_id", "location", "user_agent")


# ------------------------------------------------------ ledger-driven load


def incremental_load(
    spark: SparkSession, log: DataFrame, fact_path: str, ledger_path: str,
    files_per_step: int = 8, stop_after_steps: int | None = None,
) -> int:
    """Load the log file by file, in src_file order, with a ledger of finished files.

    Each step takes the next ``files_per_step`` files not in the ledger (only
    those names reach the driver), overwrites their partitions of the fact
    (partitioned by src_file, dynamic overwrite, so a half-written file is
    simply redone), then appends their ledger rows. A restart skips ledger
    files; a rerun without new files changes nothing. ``stop_after_steps``
    ends the run early (to exercise restarts). Returns the number of files
    loaded by this run.
    """
    shared_root(spark)
    files = log.select("src_file").distinct().checkpoint(eager=True)
    loaded = 0
    step = 0
    while stop_after_steps is None or step < stop_after_steps:
        if path_exists(spark, ledger_path):
            pending = files.join(spark.read.parquet(ledger_path).select("src_file"), "src_file", "left_anti")
        else:
            pending = files
        group = [r[0] for r in pending.orderBy("src_file").limit(files_per_step).collect()]
        if not group:
            break
        rows = log.where(F.col("src_file").isin(group))
        (
            rows.where(F.col("page") == PLAY_PAGE)
            .repartition("src_file")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("src_file")
            .parquet(fact_path)
        )
        ledger = rows.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        )
        ledger.coalesce(1).write.mode("append").parquet(ledger_path)
        loaded += len(group)
        step += 1
    return loaded


def log_incremental_restart(spark: SparkSession, root: str) -> DataFrame:
    """Run the ledger load, stop it part-way, restart it, rerun it; return the ledger."""
    log, _ = _inputs(spark, root)
    base = work_path(spark, "incremental")
    fact, ledger = f"{base}/fact", f"{base}/ledger"
    incremental_load(spark, log, fact, ledger, stop_after_steps=2)
    incremental_load(spark, log, fact, ledger)
    incremental_load(spark, log, fact, ledger)
    return spark.read.parquet(ledger).select("src_file", "rows", "plays")


# ---------------------------------------------------- ids and layouts


def dense_play_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based play ids in (start_time, session, item) order."""
    log, _ = _inputs(spark, root)
    p = plays(log).select(
        "start_time", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session")
    )
    ided = dense_ids(p, ["start_time", "session_id", "item_in_session"], id_col="play_id")
    return ided.select("play_id", "start_time", "session_id", "item_in_session")


def colocated_song_plays(spark: SparkSession, log: DataFrame, songs: DataFrame, path: str, **layout) -> DataFrame:
    """(song_id, title, year, plays) from fact and songs stored co-located on song_id below ``path``.

    Counting and joining read both tables as they are stored; only one row per
    song and part is shuffled afterwards.
    """
    matched = match_plays(plays(log), catalogue_index(songs), how="inner")
    fact = matched.select("song_id", "start_time", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"))
    per_song = songs.groupBy("song_id").agg(F.min("title").alias("title"), F.max("year").alias("year"))
    fact, per_song = store_colocated(spark, fact, per_song, "song_id", path, **layout)
    parts = fact.groupBy("song_id", PART).agg(F.count("*").alias("plays")).join(per_song, ["song_id", PART])
    return parts.groupBy("song_id", "title", "year").agg(F.sum("plays").alias("plays"))


def songplays_bucketed_join(spark: SparkSession, root: str) -> DataFrame:
    """Plays per catalogue song, joined without reshuffling the stored tables."""
    log, songs = _inputs(spark, root)
    return colocated_song_plays(spark, log, songs, work_path(spark, "colocated"))


TIME_RANGE_DEFAULT = (dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 2))


def time_range_scan(
    spark: SparkSession, root: str,
    start: dt.datetime = TIME_RANGE_DEFAULT[0], end: dt.datetime = TIME_RANGE_DEFAULT[1],
) -> DataFrame:
    """Plays with start <= start_time < end (UTC) from a fact stored sorted by start_time.

    Files and row groups hold narrow start_time ranges, so the pushed-down
    range filter skips everything outside the range.
    """
    log, _ = _inputs(spark, root)
    fact = plays(log).select(
        "start_time", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "user_id", "song", "artist",
    )
    path = write_sorted(fact, work_path(spark, "sorted-fact"), "start_time")
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return spark.read.parquet(path).where((F.col("start_time") >= lo) & (F.col("start_time") < hi))


# DuckDB statements of the results that are fixed by their definition.

UPSERT_BATCH_USERS_SQL = """
WITH r AS (
  SELECT TRY_CAST(trim(userId) AS INTEGER) AS user_id, firstName, lastName, gender, level,
         (src_file, ts, sessionId, itemInSession) AS o
  FROM log_events WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL
)
SELECT user_id, f.a AS first_name, f.b AS last_name, f.c AS gender, level
FROM (
  SELECT user_id, arg_min({'a': firstName, 'b': lastName, 'c': gender}, o) AS f, arg_max(level, o) AS level
  FROM r GROUP BY user_id
)"""

LOG_INCREMENTAL_RESTART_SQL = """
SELECT src_file, count(*) AS rows, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM log_events GROUP BY src_file"""

DENSE_PLAY_IDS_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (src_file) FROM log_events WHERE page = 'NextSong')
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession) - 1 AS play_id,
       make_timestamp(ts * 1000) AS start_time, sessionId AS session_id, itemInSession AS item_in_session
FROM p"""

SONGPLAYS_BUCKETED_JOIN_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (src_file) FROM log_events WHERE page = 'NextSong'),
idx AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM song_meta GROUP BY ALL),
f AS (SELECT i.song_id FROM p JOIN idx i ON p.song = i.title AND p.artist = i.artist_name AND p.length = i.duration),
s AS (SELECT song_id, min(title) AS title, max(year) AS year FROM song_meta GROUP BY song_id)
SELECT f.song_id, s.title, s.year, count(*) AS plays FROM f LEFT JOIN s USING (song_id) GROUP BY ALL"""

TIME_RANGE_SCAN_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (src_file) FROM log_events WHERE page = 'NextSong')
SELECT make_timestamp(ts * 1000) AS start_time, sessionId AS session_id, itemInSession AS item_in_session,
       TRY_CAST(trim(userId) AS INTEGER) AS user_id, song, artist
FROM p WHERE make_timestamp(ts * 1000) >= TIMESTAMP '2024-04-01' AND make_timestamp(ts * 1000) < TIMESTAMP '2024-04-02'"""
