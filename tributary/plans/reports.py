"""Listening reports over the activity log and the song catalogue.

Every report aggregates with partial (map-side) aggregation, so a hot user or
song only adds rows to the partial buffers, never a whole group to one task.
Ranked reports use top-k (take-ordered) plans instead of a full sort.
Each report has a DuckDB statement of the same result (``*_SQL``) used as an
independent check in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tributary.functions.common import ts_millis, user_id
from tributary.operators.dedupe import distinct_except
from tributary.operators.match import catalogue_index, match_plays
from tributary.plans.log import plays
from tributary.session import shared_root, use_utc, work_path
from tributary.sources.tables import read_table

# Common table expressions of the DuckDB statements below.
PLAYS_CTE = """
plays AS (
  SELECT *, make_timestamp(ts * 1000) AS start_time,
         TRY_CAST(trim(userId) AS INTEGER) AS user_id
  FROM (SELECT DISTINCT * EXCLUDE (src_file) FROM log_events WHERE page = 'NextSong')
)"""
MATCHED_CTE = PLAYS_CTE + """,
idx AS (
  SELECT title, artist_name, duration, min({'s': song_id, 'a': artist_id}) AS best
  FROM song_meta GROUP BY ALL
),
matched AS (
  SELECT p.*, i.best.s AS song_id, i.best.a AS artist_id
  FROM plays p JOIN idx i
    ON p.song = i.title AND p.artist = i.artist_name AND p.length = i.duration
)"""


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "log_events")


def _matched(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated plays with their exact catalogue match; unmatched left out."""
    log = _log(spark, root)
    songs = read_table(spark, root, "song_meta")
    return match_plays(plays(log), catalogue_index(songs), how="inner")


def _paid() -> F.Column:
    return F.count_if(F.col("level") == "paid")


# ------------------------------------------------------------------ trends

PLAY_TRENDS_MONTH_SQL = "WITH " + PLAYS_CTE + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       (count(*) FILTER (WHERE level = 'paid'))::DOUBLE / count(*) AS paid_share,
       count(DISTINCT sessionId) AS sessions
FROM plays GROUP BY ALL"""


def play_trends_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month: plays, listeners, paid plays and share, sessions."""
    p = plays(_log(spark, root))
    return p.groupBy(
        F.year("start_time").alias("year"), F.month("start_time").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        _paid().alias("paid_plays"),
        (_paid() / F.count(F.lit(1))).alias("paid_share"),
        F.count_distinct("sessionId").alias("sessions"),
    )


PLAY_TRENDS_HOUR_WEEKDAY_SQL = "WITH " + PLAYS_CTE + """
SELECT CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT CAST(start_time AS DATE)) AS days,
       count(*)::DOUBLE / count(DISTINCT CAST(start_time AS DATE)) AS plays_per_day
FROM plays GROUP BY ALL"""


def play_trends_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays by weekday (1 = Sunday) and hour, with listeners and plays per day."""
    p = plays(_log(spark, root))
    return p.groupBy(
        F.dayofweek("start_time").alias("weekday"), F.hour("start_time").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct(F.to_date("start_time")).alias("days"),
    ).withColumn("plays_per_day", F.col("plays") / F.col("days"))


PLAYS_BY_LEVEL_SQL = "WITH " + PLAYS_CTE + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, level,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, avg(length) AS avg_length
FROM plays GROUP BY ALL"""


def plays_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Per month and account level at play time: plays, listeners, mean length."""
    p = plays(_log(spark, root))
    return p.groupBy(
        F.year("start_time").alias("year"), F.month("start_time").alias("month"), "level"
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.avg("length").alias("avg_length"),
    )


PLAYS_BY_LOCATION_SQL = "WITH " + PLAYS_CTE + """
SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       (count(*) FILTER (WHERE level = 'paid'))::DOUBLE / count(*) AS paid_share
FROM plays GROUP BY ALL"""


def plays_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Per listener location text (NULL is a group): plays, listeners, paid share."""
    p = plays(_log(spark, root))
    return p.groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        (_paid() / F.count(F.lit(1))).alias("paid_share"),
    )


USER_MONTHLY_LISTENING_SQL = "WITH " + PLAYS_CTE + """
SELECT user_id, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       count(*) AS plays, sum(length) AS seconds,
       count(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS songs,
       count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM plays WHERE user_id IS NOT NULL GROUP BY ALL"""


def user_monthly_listening(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and month: plays, seconds listened, songs, sessions, paid plays."""
    p = plays(_log(spark, root)).where(F.col("user_id").isNotNull())
    return p.groupBy(
        "user_id", F.year("start_time").alias("year"), F.month("start_time").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").alias("seconds"),
        F.count_distinct("song", "artist").alias("songs"),
        F.count_distinct("sessionId").alias("sessions"),
        _paid().alias("paid_plays"),
    )


USER_SESSIONS_SUMMARY_SQL = """
WITH r AS (
  SELECT *, TRY_CAST(trim(userId) AS INTEGER) AS user_id
  FROM (SELECT DISTINCT * EXCLUDE (src_file) FROM log_events)
)
SELECT sessionId AS session_id, min(user_id) AS user_id,
       make_timestamp(min(ts) * 1000) AS started_at, make_timestamp(max(ts) * 1000) AS ended_at,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS songs,
       (max(ts) - min(ts)) / 1000.0 AS seconds,
       arg_max(level, (ts, itemInSession)) AS last_level
FROM r GROUP BY sessionId"""


def user_sessions_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: user, first/last time, events, plays, songs, length, last level."""
    log = _log(spark, root)
    r = distinct_except(log, ["src_file"]).withColumn("user_id", user_id("userId"))
    return r.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min("user_id").alias("user_id"),
        ts_millis(F.min("ts")).alias("started_at"),
        ts_millis(F.max("ts")).alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.count_distinct("song", "artist").alias("songs"),
        ((F.max("ts") - F.min("ts")) / 1000.0).alias("seconds"),
        F.max_by("level", F.struct("ts", "itemInSession")).alias("last_level"),
    )


DAILY_ACTIVE_USERS_SQL = """
WITH r AS (
  SELECT DISTINCT * EXCLUDE (src_file, userId), TRY_CAST(trim(userId) AS INTEGER) AS user_id,
         CAST(make_timestamp(ts * 1000) AS DATE) AS day, userId
  FROM log_events WHERE TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL
)
SELECT day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE page = 'NextSong') AS playing_users,
       count(DISTINCT user_id) FILTER (WHERE level = 'paid') AS paid_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM r GROUP BY day"""


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of ts: active, playing and paying listeners, and plays."""
    log = _log(spark, root)
    r = distinct_except(log.where(user_id("userId").isNotNull()), ["src_file"])
    r = r.select(
        user_id("userId").alias("user_id"),
        F.to_date(ts_millis("ts")).alias("day"),
        "page", "level",
    )
    return r.groupBy("day").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("page") == "NextSong", F.col("user_id"))).alias("playing_users"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
    )


LEVEL_TRANSITIONS_SQL = """
WITH r AS (
  SELECT TRY_CAST(trim(userId) AS INTEGER) AS user_id, ts, sessionId, itemInSession, level
  FROM log_events WHERE TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL
), l AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS prev
  FROM r
)
SELECT DISTINCT user_id, make_timestamp(ts * 1000) AS changed_at, prev AS from_level, level AS to_level
FROM l WHERE prev IS NOT NULL AND prev <> level"""


def level_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a user's level between consecutive rows in time order.

    Skew-safe: consecutive rows are compared inside (user, UTC hour) buckets,
    so a user with a large share of the log spreads over many tasks; the change
    across a bucket border compares each bucket's first level with the previous
    non-empty bucket's last level, over a small per-(user, hour) summary.
    """
    log = _log(spark, root)
    order = ["ts", "sessionId", "itemInSession"]
    r = log.select(
        user_id("userId").alias("user_id"), "ts", "sessionId", "itemInSession", "level",
        F.date_trunc("hour", ts_millis("ts")).alias("_slot"),
    ).where(F.col("user_id").isNotNull())
    w = Window.partitionBy("user_id", "_slot").orderBy(*order)
    inner = (
        r.withColumn("_prev", F.lag("level").over(w))
        .where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("level")))
        .select("user_id", F.col("ts").alias("_ts"), F.col("_prev").alias("from_level"), F.col("level").alias("to_level"))
    )
    key = F.struct(*order)
    summary = r.groupBy("user_id", "_slot").agg(
        F.min_by("level", key).alias("_first"),
        F.max_by("level", key).alias("_last"),
        F.min("ts").alias("_first_ts"),
    )
    w2 = Window.partitionBy("user_id").orderBy("_slot")
    border = (
        summary.withColumn("_prev_last", F.lag("_last").over(w2))
        .where(F.col("_prev_last").isNotNull() & (F.col("_prev_last") != F.col("_first")))
        .select("user_id", F.col("_first_ts").alias("_ts"), F.col("_prev_last").alias("from_level"), F.col("_first").alias("to_level"))
    )
    return inner.unionByName(border).select(
        "user_id", ts_millis("_ts").alias("changed_at"), "from_level", "to_level"
    ).distinct()


# Inactivity gap that ends a listening session, in milliseconds (30 minutes).
SESSION_GAP_MS = 30 * 60 * 1000

GAP_SESSIONS_SQL = "WITH " + PLAYS_CTE + """,
l AS (
  SELECT user_id, ts, sessionId, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev
  FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END) OVER (
    PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_seq
  FROM l
)
SELECT user_id, session_seq, make_timestamp(min(ts) * 1000) AS started_at,
       make_timestamp(max(ts) * 1000) AS ended_at, count(*) AS plays,
       count(DISTINCT sessionId) AS logged_sessions
FROM s GROUP BY user_id, session_seq"""


def gap_sessions(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Split each listener's plays into sessions at gaps longer than ``gap_ms``.

    One row per derived session: user, 1-based number in time order, first and
    last play time, plays, and how many logged session ids it spans (1 where the
    log's own sessions agree with the inactivity rule). Plays without a user or
    a time are left out.

    Skew-safe without ordering a user's plays: time is cut into slots as wide
    as the gap, so two plays of one slot are never a gap apart and a session
    can only start at a user's first play of a slot. Plays are first reduced
    to one row per (user, slot, logged session); the starts and the running
    session number come from a per-(user, slot) summary whose size is bounded
    by the time span covered, not by how many plays a user has.
    """
    log = _log(spark, root)
    r = plays(log).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "ts", "sessionId", (F.col("ts") - F.pmod("ts", F.lit(gap_ms))).alias("_slot"),
    )
    # The narrow cell table feeds both the slot summary and the final join;
    # checkpointing it keeps the whole-row dedupe of the log to one pass.
    shared_root(spark)
    cells = r.groupBy("user_id", "_slot", "sessionId").agg(
        F.min("ts").alias("_min"), F.max("ts").alias("_max"), F.count(F.lit(1)).alias("_plays"),
    ).checkpoint(eager=True)
    slots = cells.groupBy("user_id", "_slot").agg(F.min("_min").alias("_min"), F.max("_max").alias("_max"))
    w = Window.partitionBy("user_id").orderBy("_slot")
    prev_max = F.lag("_max").over(w)
    slots = slots.withColumn(
        "_opens", (prev_max.isNull() | (F.col("_min") - prev_max > gap_ms)).cast("long")
    ).select("user_id", "_slot", F.sum("_opens").over(w).alias("session_seq"))
    return cells.join(slots, ["user_id", "_slot"]).groupBy("user_id", "session_seq").agg(
        ts_millis(F.min("_min")).alias("started_at"),
        ts_millis(F.max("_max")).alias("ended_at"),
        F.sum("_plays").alias("plays"),
        F.count_distinct("sessionId").alias("logged_sessions"),
    )


SESSION_PLAYS_PERCENTILES_SQL = "WITH " + PLAYS_CTE + """,
s AS (SELECT sessionId, count(*) AS n, min(start_time) AS t FROM plays GROUP BY sessionId)
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, count(*) AS sessions,
       quantile_disc(n, 0.5) AS p50, quantile_disc(n, 0.9) AS p90, quantile_disc(n, 0.99) AS p99,
       max(n) AS max_plays
FROM s GROUP BY ALL"""


def session_plays_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per month of session start: sessions, p50/p90/p99 and max plays per session.

    Sessions of equal length are counted first, so the quantiles are exact and the
    running sum sees one row per month and length, however many sessions there are.
    """
    s = plays(_log(spark, root)).groupBy("sessionId").agg(F.count("*").alias("n"), F.min("start_time").alias("t"))
    lengths = s.groupBy(F.year("t").alias("year"), F.month("t").alias("month"), "n").agg(F.count("*").alias("many"))
    month = Window.partitionBy("year", "month")
    ranked = lengths.withColumn("upto", F.sum("many").over(month.orderBy("n"))).withColumn("all", F.sum("many").over(month))
    return ranked.groupBy("year", "month").agg(
        F.sum("many").alias("sessions"),
        *(F.min(F.when(F.col("upto") * 100 >= F.col("all") * q, F.col("n"))).alias(f"p{q}") for q in (50, 90, 99)),
        F.max("n").alias("max_plays"),
    )


# ------------------------------------------------------ catalogue reports

SONGPLAY_MATCH_RATE_SQL = "WITH " + PLAYS_CTE + """,
ex AS (SELECT DISTINCT title, artist_name, duration FROM song_meta),
ro AS (SELECT DISTINCT title, artist_name, round(duration) AS d FROM song_meta),
m AS (
  SELECT p.start_time,
         EXISTS (SELECT 1 FROM ex WHERE ex.title = p.song AND ex.artist_name = p.artist AND ex.duration = p.length) AS hit,
         EXISTS (SELECT 1 FROM ro WHERE ro.title = p.song AND ro.artist_name = p.artist AND ro.d = round(p.length)) AS rhit
  FROM plays p
)
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       count(*) AS plays, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE rhit) AS rounded,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS match_rate
FROM m GROUP BY ALL"""


def songplay_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per month: plays, exact catalogue matches, matches on rounded lengths, match rate.

    A song's plays of one month are counted before they are matched, so a frequent song is one row.
    """
    log = _log(spark, root)
    songs = read_table(spark, root, "song_meta")
    p = plays(log).groupBy(
        F.year("start_time").alias("year"), F.month("start_time").alias("month"), "song", "artist", "length"
    ).agg(F.count(F.lit(1)).alias("_plays"))
    exact = catalogue_index(songs).select("_m_title", "_m_artist", "_m_length", F.lit(True).alias("_hit"))
    m = match_plays(p, exact).withColumnRenamed("_hit", "_exact")
    rounded = catalogue_index(songs, round_duration=True).select(
        "_m_title", "_m_artist", "_m_length", F.lit(True).alias("_hit")
    )
    m = match_plays(m, rounded, round_length=True)
    return m.groupBy("year", "month").agg(
        F.sum("_plays").alias("plays"),
        F.sum(F.when(F.col("_exact"), F.col("_plays")).otherwise(0)).alias("matched"),
        F.sum(F.when(F.col("_hit"), F.col("_plays")).otherwise(0)).alias("rounded"),
    ).withColumn("match_rate", F.col("matched") / F.col("plays"))


LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT src_file, CAST(regexp_extract(src_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
         CAST(make_timestamp(ts * 1000) AS DATE) AS d
  FROM log_events
)
SELECT src_file, file_date, count(*) AS rows,
       count(*) FILTER (WHERE d < file_date) AS late_rows,
       CAST(greatest(max(file_date - d), 0) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE d > file_date) AS early_rows
FROM r GROUP BY ALL"""


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per daily log file: rows, rows older than the file's day, worst lateness, early rows."""
    log = _log(spark, root)
    r = log.select(
        "src_file",
        F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1)).alias("file_date"),
        F.to_date(ts_millis("ts")).alias("_d"),
    )
    return r.groupBy("src_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_d") < F.col("file_date")).alias("late_rows"),
        F.greatest(F.max(F.datediff("file_date", "_d")), F.lit(0)).cast("int").alias("max_days_late"),
        F.count_if(F.col("_d") > F.col("file_date")).alias("early_rows"),
    )


@pandas_udf(StringType())
def nfc_fold(s):
    """Unicode NFC form, outer blanks removed, lower-cased (vectorised over Arrow batches)."""
    import unicodedata

    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip(" ").lower()
    )


UNMATCHED_SONGS_SQL = "WITH " + PLAYS_CTE + """,
ex AS (SELECT DISTINCT title, artist_name, duration FROM song_meta),
u AS (
  SELECT p.* FROM plays p
  WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.title = p.song AND ex.artist_name = p.artist AND ex.duration = p.length)
),
g AS (
  SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM u GROUP BY song, artist ORDER BY plays DESC, song NULLS LAST, artist NULLS LAST LIMIT 100
)
SELECT g.song, g.artist, g.plays, g.listeners,
       EXISTS (SELECT 1 FROM song_meta s WHERE s.title = g.song
               AND lower(trim(nfc_normalize(s.artist_name), ' ')) = lower(trim(nfc_normalize(g.artist), ' '))) AS near_match
FROM g"""


def unmatched_songs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most played (song, artist) pairs without an exact catalogue entry.

    Ties go by song, then artist, in binary order with NULLs last.

    near_match tells whether a catalogue song of that title has the artist
    name after NFC normalisation, trimming and lower-casing; it is evaluated
    only on the k reported pairs and the catalogue rows of their titles.
    """
    log = _log(spark, root)
    songs = read_table(spark, root, "song_meta")
    p = plays(log)
    exact = catalogue_index(songs).select("_m_title", "_m_artist", "_m_length")
    cond = (
        (p["song"] == exact["_m_title"]) & (p["artist"] == exact["_m_artist"]) & (p["length"] == exact["_m_length"])
    )
    u = p.join(exact, cond, "left_anti")
    top = (
        u.groupBy("song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
        .orderBy(F.desc("plays"), F.asc_nulls_last("song"), F.asc_nulls_last("artist"))
        .limit(k)
    )
    cand = songs.select(F.col("title").alias("_t"), "artist_name").join(
        top.select(F.col("song").alias("_t")).distinct(), "_t", "left_semi"
    ).select("_t", nfc_fold("artist_name").alias("_a")).distinct()
    t = top.withColumn("_a", nfc_fold("artist"))
    near = t.join(cand, (t["song"] == cand["_t"]) & (t["_a"] == cand["_a"]), "left_semi").select(
        "song", "artist", F.lit(True).alias("_near")
    )
    return t.join(near, ["song", "artist"], "left").select(
        "song", "artist", "plays", "listeners",
        F.coalesce("_near", F.lit(False)).alias("near_match"),
    )


TOP_ARTISTS_SQL = "WITH " + MATCHED_CTE + """,
names AS (SELECT artist_id, min(artist_name) AS name FROM song_meta GROUP BY artist_id),
g AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM matched GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, g.artist_id) AS INTEGER) AS rank,
       g.artist_id, n.name, g.plays, g.listeners
FROM g LEFT JOIN names n USING (artist_id)
ORDER BY plays DESC, artist_id LIMIT 10"""


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most played artists (ties by artist_id) with listeners and name."""
    m = _matched(spark, root)
    songs = read_table(spark, root, "song_meta")
    top = (
        m.groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
        .orderBy(F.desc("plays"), "artist_id")
        .limit(k)
    )
    names = songs.groupBy("artist_id").agg(F.min("artist_name").alias("name"))
    ranked = top.join(names, "artist_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("plays"), "artist_id"))
    )
    return ranked.select("rank", "artist_id", "name", "plays", "listeners")


TOP_SONGS_PER_ARTIST_SQL = "WITH " + MATCHED_CTE + """,
titles AS (SELECT song_id, min(title) AS title FROM song_meta GROUP BY song_id),
g AS (SELECT artist_id, song_id, count(*) AS plays FROM matched GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY plays DESC, song_id) AS rank FROM g)
SELECT r.artist_id, CAST(r.rank AS INTEGER) AS rank, r.song_id, t.title, r.plays
FROM r LEFT JOIN titles t USING (song_id) WHERE r.rank <= 3"""


def top_songs_per_artist(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Within each artist, the k most played songs (ties by song_id), ranked 1..k."""
    m = _matched(spark, root)
    songs = read_table(spark, root, "song_meta")
    g = m.groupBy("artist_id", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("artist_id").orderBy(F.desc("plays"), "song_id")
    r = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    return r.join(titles, "song_id", "left").select("artist_id", "rank", "song_id", "title", "plays")


SONG_PLAYS_LISTENERS_SQL = "WITH " + MATCHED_CTE + """
SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM matched GROUP BY song_id"""


def song_plays_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Per played catalogue song: plays, distinct listeners, paid plays."""
    m = _matched(spark, root)
    return m.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        _paid().alias("paid_plays"),
    )


def daily_listeners(matched: DataFrame, lg_k: int = 12) -> DataFrame:
    """(day, song_id, plays, listeners) of ``matched`` plays; ``listeners`` is a sketch of user ids.

    A sketch takes at most 2^``lg_k`` bytes and counts with a relative standard error
    of 1.04 / 2^(lg_k / 2), 1.6% by default. Store this table once per day: any period's
    listeners follow from its days, which plain distinct counts do not allow.
    """
    return matched.groupBy(F.to_date("start_time").alias("day"), "song_id").agg(
        F.count("*").alias("plays"), F.hll_sketch_agg("user_id", lg_k).alias("listeners")
    )


def listeners_of_days(days: DataFrame) -> DataFrame:
    """(song_id, plays, listeners_approx) over all given rows of daily_listeners()."""
    merged = days.groupBy("song_id").agg(F.sum("plays").alias("plays"), F.hll_union_agg("listeners").alias("all"))
    # A sketch still remembers in which order users came and counts by that. Merged with
    # itself it keeps its users and forgets the order, so reruns give equal estimates.
    return merged.select("song_id", "plays", F.hll_sketch_estimate(F.hll_union("all", "all")).alias("listeners_approx"))


def approx_song_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Per played song: exact plays and estimated distinct listeners, from stored daily sketches."""
    path = work_path(spark, "daily-listeners")
    daily_listeners(_matched(spark, root)).write.partitionBy("day").parquet(path)
    return listeners_of_days(spark.read.parquet(path))


ARTIST_WEEKLY_TREND_SQL = "WITH " + MATCHED_CTE + """,
g AS (SELECT artist_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS plays
      FROM matched GROUP BY ALL)
SELECT g.artist_id, g.week_start, g.plays, coalesce(p.plays, 0) AS prev_plays,
       g.plays - coalesce(p.plays, 0) AS change
FROM g LEFT JOIN g p ON p.artist_id = g.artist_id AND p.week_start = g.week_start - INTERVAL 7 DAY"""


def artist_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per artist and ISO week (Monday start): plays, previous week's plays, change."""
    m = _matched(spark, root)
    g = m.groupBy(
        "artist_id", F.to_date(F.date_trunc("week", "start_time")).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("plays"))
    before = F.lag(F.struct("week_start", "plays")).over(Window.partitionBy("artist_id").orderBy("week_start"))
    follows = F.date_add(before["week_start"], 7) == F.col("week_start")
    return g.withColumn("prev_plays", F.when(follows, before["plays"]).otherwise(0)).withColumn(
        "change", F.col("plays") - F.col("prev_plays")
    )


LISTENER_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS user_id,
         CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL
), c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS listeners,
       cohort_size, count(*) / cohort_size AS retention
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size"""


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per week of first play and later week: how many of the cohort still play.

    One shuffle carries a listener's set of weeks, combined before it, so a
    listener with a tenth of the log moves as little as any other.
    """
    week = F.to_date(F.date_trunc("week", ts_millis("ts")))
    p = _log(spark, root).where("page = 'NextSong' and ts is not null").select(user_id("userId").alias("user_id"), week.alias("week"))
    weeks = p.where("user_id is not null").groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    seen = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    cells = seen.groupBy("cohort_week", F.expr("cast(datediff(week, cohort_week) / 7 as int)").alias("weeks_since")).agg(
        F.count("*").alias("listeners")
    )
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return cells.withColumn("cohort_size", size).withColumn("retention", F.col("listeners") / F.col("cohort_size"))


SONGS_PLAYED_TOGETHER_SQL = """
WITH idx AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id FROM song_meta GROUP BY ALL
), p AS (
  SELECT DISTINCT sessionId, song_id FROM log_events
  JOIN idx ON song = title AND artist = artist_name AND length = duration
  WHERE page = 'NextSong' AND song_id IS NOT NULL
), n AS (
  SELECT a.song_id, b.song_id AS other_song_id, count(*) AS sessions
  FROM p a JOIN p b ON a.sessionId = b.sessionId AND a.song_id <> b.song_id GROUP BY ALL
)
SELECT song_id, CAST(row_number() OVER (PARTITION BY song_id ORDER BY sessions DESC, other_song_id) AS INTEGER) AS rank,
       other_song_id, sessions
FROM n QUALIFY rank <= 10"""


def songs_played_together(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every song the ``k`` songs that share most listening sessions with it.

    A session's songs are paired once, smaller id first, and counted before the
    counts are mirrored, which halves the largest shuffle.
    """
    shared_root(spark)
    log = read_table(spark, root, "log_events").where("page = 'NextSong' and sessionId is not null")
    songs = read_table(spark, root, "song_meta").where("song_id is not null")
    heard = match_plays(log, catalogue_index(songs), how="inner").select("sessionId", "song_id").distinct().checkpoint()
    pairs = heard.join(heard.withColumnRenamed("song_id", "other_song_id"), "sessionId").where("song_id < other_song_id")
    counts = pairs.groupBy("song_id", "other_song_id").agg(F.count("*").alias("sessions"))
    both = counts.select("sessions", F.inline(F.array(
        F.struct("song_id", "other_song_id"),
        F.struct(F.col("other_song_id").alias("song_id"), F.col("song_id").alias("other_song_id")),
    )))
    order = Window.partitionBy("song_id").orderBy(F.desc("sessions"), "other_song_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "song_id", "rank", "other_song_id", "sessions"
    )
