"""Audience reports behind business decisions: what artists' rights are worth, how
upgrades come about, how much streaming capacity is needed, and which catalogue
song was meant by plays that name none exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.common import ts_millis, user_id
from tributary.operators.match import catalogue_index, match_plays
from tributary.plans.log import plays
from tributary.plans.reports import MATCHED_CTE, PLAYS_CTE, nfc_fold
from tributary.session import shared_root, use_utc
from tributary.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "log_events")


ARTIST_RIGHTS_VALUE_SQL = "WITH " + MATCHED_CTE + """,
p AS (SELECT *, year(start_time) AS y, month(start_time) AS m FROM matched WHERE level = 'paid' AND user_id IS NOT NULL),
t AS (SELECT y, m, user_id, count(*) AS all_plays FROM p GROUP BY ALL),
pool AS (SELECT y, m, count(*) AS months FROM t GROUP BY ALL)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, artist_id, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, sum(1 / all_plays) AS listener_months, sum(1 / all_plays) / any_value(months) AS pool_share
FROM p JOIN t USING (y, m, user_id) JOIN pool USING (y, m) GROUP BY y, m, artist_id"""


def artist_rights_value(spark: SparkSession, root: str) -> DataFrame:
    """Each paying listener's month, worth 1, shared among the artists they heard.

    Plays are counted per listener, month and artist before anything else, so a
    listener with a large share of the log weighs and costs no more than others.
    """
    shared_root(spark)
    paid = plays(_log(spark, root).where("level = 'paid'")).where("user_id is not null")
    heard = match_plays(paid, catalogue_index(read_table(spark, root, "song_meta")), how="inner")
    month = [F.year("start_time").alias("year"), F.month("start_time").alias("month")]
    counts = heard.groupBy("user_id", *month, "artist_id").agg(F.count("*").alias("plays"))
    share = F.col("plays") / F.sum("plays").over(Window.partitionBy("user_id", "year", "month"))
    artists = counts.withColumn("share", share).groupBy("year", "month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("listeners"), F.sum("share").alias("listener_months")
    ).checkpoint()  # read twice below
    pools = artists.groupBy("year", "month").agg(F.sum("listener_months").alias("pool"))
    return artists.join(pools, ["year", "month"]).select(
        "year", "month", "artist_id", "plays", "listeners", "listener_months",
        (F.col("listener_months") / F.col("pool")).alias("pool_share"),
    )


UPGRADE_FUNNEL_SQL = """
WITH l AS (
  SELECT TRY_CAST(trim(userId) AS INTEGER) AS u, ts, page, level FROM log_events WHERE TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL
), e AS (SELECT u, min(ts) AS entered FROM l WHERE page = 'Upgrade' AND level = 'free' GROUP BY u),
o AS (SELECT u, min(ts) AS ordered FROM l JOIN e USING (u) WHERE page = 'Submit Upgrade' AND ts >= entered GROUP BY u),
p AS (SELECT DISTINCT u FROM l JOIN o USING (u) WHERE level = 'paid' AND ts >= ordered)
SELECT CAST(year(make_timestamp(entered * 1000)) AS INTEGER) AS year, CAST(month(make_timestamp(entered * 1000)) AS INTEGER) AS month,
       count(*) AS viewed, count(o.u) AS ordered, count(p.u) AS paying, count(p.u) / count(*) AS paying_share
FROM e LEFT JOIN o USING (u) LEFT JOIN p USING (u) GROUP BY 1, 2"""


def upgrade_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per month: free listeners who first saw the upgrade page, then ordered, then paid.

    A listener is reduced to a first view and a last paid row before the shuffle; only
    the few order rows are joined.
    """
    log = _log(spark, root).select(user_id("userId").alias("user_id"), "ts", "page", "level").where("user_id is not null")
    listeners = log.where("level = 'paid' or page = 'Upgrade'").groupBy("user_id").agg(
        F.min(F.expr("if(page = 'Upgrade' and level = 'free', ts, null)")).alias("entered"),
        F.max(F.expr("if(level = 'paid', ts, null)")).alias("last_paid"),
    ).where("entered is not null")
    orders = log.where("page = 'Submit Upgrade'").select("user_id", F.col("ts").alias("order_ts")).distinct()
    steps = listeners.join(orders, "user_id", "left").groupBy("user_id", "entered", "last_paid").agg(
        F.min(F.expr("if(order_ts >= entered, order_ts, null)")).alias("ordered")
    )
    entered = ts_millis("entered")
    months = steps.groupBy(F.year(entered).alias("year"), F.month(entered).alias("month")).agg(
        F.count("*").alias("viewed"), F.count("ordered").alias("ordered"),
        F.count_if(F.col("last_paid") >= F.col("ordered")).alias("paying"),
    )
    return months.withColumn("paying_share", F.col("paying") / F.col("viewed"))


HOUR_US = 3_600_000_000
SECOND_US = 1_000_000

PEAK_CONCURRENT_STREAMS_SQL = """
WITH p AS (
  SELECT sessionId AS s, ts * 1000 AS a, ts * 1000 + CAST(round(length * 1000000) AS BIGINT) AS b
  FROM log_events WHERE page = 'NextSong' AND length > 0
), m AS (SELECT *, max(b) OVER (PARTITION BY s ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM p),
i AS (SELECT *, sum(CASE WHEN before >= a THEN 0 ELSE 1 END) OVER (PARTITION BY s ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS run FROM m),
r AS (SELECT s, min(a) AS a, max(b) AS b FROM i GROUP BY s, run),
h AS (SELECT s, a, b, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS hour FROM r),
c AS (SELECT hour, greatest(a, hour * 3600000000) AS a, least(b, (hour + 1) * 3600000000) AS b FROM h),
n AS (SELECT x.hour, x.a, count(*) AS n FROM (SELECT DISTINCT hour, a FROM c) x JOIN c ON c.hour = x.hour AND c.a <= x.a AND c.b > x.a GROUP BY ALL),
k AS (SELECT hour, max(n) AS peak, arg_min(a, (-n, a)) AS top FROM n GROUP BY hour)
SELECT make_timestamp(hour * 3600000000) AS hour_start, peak, make_timestamp(top) AS peak_at, sum(b - a) / 3600000000 AS stream_hours
FROM c JOIN k USING (hour) GROUP BY hour, peak, top"""


def peak_concurrent_streams(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: most sessions streaming at one instant, the first such instant, and hours streamed.

    Plays are cut at full hours, which bounds what one session can bring into a task.
    Streams are then counted within each second first and carried from second to second
    of the hour, so a busy hour is spread over many tasks.
    """
    log = _log(spark, root).where("page = 'NextSong' and length > 0")
    runs = log.select(
        "sessionId", (F.col("ts") * 1000).alias("start"),
        (F.col("ts") * 1000 + F.round(F.col("length") * 1e6).try_cast("bigint")).alias("stop"),
    ).where("stop > start")
    hours = runs.select("*", F.explode(F.expr(f"sequence(start div {HOUR_US}, (stop - 1) div {HOUR_US})")).alias("hour"))
    cut = hours.groupBy("sessionId", "hour", F.greatest("start", F.col("hour") * HOUR_US).alias("start")).agg(
        F.max(F.least("stop", (F.col("hour") + 1) * HOUR_US)).alias("stop")
    )
    # What a play adds to its session's time on begins where all earlier ones have ended.
    earlier = Window.partitionBy("sessionId", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = cut.withColumn("start", F.greatest("start", F.max("stop").over(earlier))).where("stop > start")
    edges = added.select("hour", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step"), (F.col("stop") - F.col("start")).alias("time_on")),
        F.struct(F.col("stop").alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("bigint").alias("time_on")),
    ))).where(F.col("at") < (F.col("hour") + 1) * HOUR_US)
    second = F.expr(f"at div {SECOND_US}").alias("second")
    instants = edges.groupBy("hour", second, "at").agg(F.sum("step").alias("step"), F.sum("time_on").alias("time_on"))
    level = F.sum("step").over(Window.partitionBy("hour", "second").orderBy("at"))
    seconds = instants.withColumn("level", level).groupBy("hour", "second").agg(
        F.sum("step").alias("step"), F.sum("time_on").alias("time_on"),
        F.max(F.struct("level", (-F.col("at")).alias("at"))).alias("top"),
    )
    carried = F.sum("step").over(Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1))
    top = F.struct((F.col("top.level") + F.coalesce(carried, F.lit(0))).alias("level"), F.col("top.at").alias("at"))
    peaks = seconds.withColumn("top", top).groupBy("hour").agg(F.max("top").alias("top"), F.sum("time_on").alias("time_on"))
    return peaks.select(
        F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour_start"), F.col("top.level").alias("peak"),
        F.timestamp_micros(-F.col("top.at")).alias("peak_at"), (F.col("time_on") / HOUR_US).alias("stream_hours"),
    )


PLAY_SONG_CORRECTIONS_SQL = "WITH " + PLAYS_CTE + """,
u AS (
  SELECT song, artist, length, count(*) AS plays FROM plays p
  WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM song_meta s WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
  GROUP BY ALL
), c AS (
  SELECT u.*, song_id, artist_id, round(abs(duration - length), 5) AS off
  FROM u JOIN song_meta ON lower(trim(nfc_normalize(title), ' ')) = lower(trim(nfc_normalize(song), ' '))
   AND lower(trim(nfc_normalize(artist_name), ' ')) = lower(trim(nfc_normalize(artist), ' '))
)
SELECT song, artist, length, song_id, artist_id, off AS seconds_off, plays FROM c WHERE off < 0.5
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY off, song_id, artist_id) = 1"""

MOST_SECONDS_OFF = 0.5


def play_song_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue song meant by each (song, artist, length) that matches none exactly.

    Texts are compared after NFC normalisation, trimming and lower-casing; lengths may be
    less than half a second off. Both sides are reduced to distinct keys, and lengths meet
    only in neighbouring half seconds, so a title with many lengths is not paired with itself.
    """
    catalogue = catalogue_index(read_table(spark, root, "song_meta"))
    named = plays(_log(spark, root)).where("song is not null and artist is not null and length is not null")
    exact = (
        (named["song"] == catalogue["_m_title"]) & (named["artist"] == catalogue["_m_artist"])
        & (named["length"] == catalogue["_m_length"])
    )
    missed = named.join(catalogue, exact, "left_anti").groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    slot = lambda c: F.floor(F.col(c) / MOST_SECONDS_OFF)
    wanted = missed.select("*", nfc_fold("song").alias("title_key"), nfc_fold("artist").alias("artist_key"), slot("length").alias("slot"))
    offered = catalogue.select(
        nfc_fold("_m_title").alias("title_key"), nfc_fold("_m_artist").alias("artist_key"), "song_id", "artist_id",
        F.col("_m_length").alias("duration"), F.explode(F.sequence(slot("_m_length") - 1, slot("_m_length") + 1)).alias("slot"),
    )
    off = F.round(F.abs(F.col("duration") - F.col("length")), 5).alias("seconds_off")
    near = wanted.join(offered, ["title_key", "artist_key", "slot"]).select("song", "artist", "length", "plays", off, "song_id", "artist_id")
    best = near.where(F.col("seconds_off") < MOST_SECONDS_OFF).groupBy("song", "artist", "length", "plays").agg(
        F.min(F.struct("seconds_off", "song_id", "artist_id")).alias("best")
    )
    return best.select("song", "artist", "length", "best.song_id", "best.artist_id", "best.seconds_off", "plays")
