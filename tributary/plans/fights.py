"""Fight-statistics star schema and reports from scraped records.

Inputs are scraped fight records (one per fight, fighter, round and
statistics table) and fighter profiles. Exact repeats of a record count
once. Bout-level facts come from one aggregate per fight_url, so no report
joins records with themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary import schemas
from tributary.functions import measures as M
from tributary.functions.common import date_parts
from tributary.operators.quality import fk_orphans
from tributary.operators.sinks import read_back, write_parquet
from tributary.plans.ratings import bout_sides
from tributary.session import use_utc, work_path
from tributary.sources.json_tree import scan_json_array, scan_json_records
from tributary.sources.tables import read_table

# DuckDB expressions shared by the statements below.
_FIGHT_DATE = "CAST(try_strptime(date, '%B %d, %Y') AS DATE)"
_WEIGHT_CLASS = "regexp_replace(regexp_replace(trim(bout), ' Bout$', ''), ' Title$', '')"
_LAST = "regexp_extract({0}, '([^/]*)$', 1)"


def _rounds(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "fight_rounds").dropDuplicates()


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fighter_profiles").dropDuplicates(["profile_url"])


def bouts(rounds: DataFrame) -> DataFrame:
    """One row per fight_url: event, date, class, referee, method, end round."""
    return rounds.groupBy("fight_url").agg(
        F.max("event_url").alias("event_url"),
        F.max("date").alias("date"),
        F.max("location").alias("location"),
        F.max("bout").alias("bout"),
        F.max("method").alias("method"),
        F.max("referee").alias("referee"),
        F.max("round").alias("end_round"),
    ).withColumn("fight_date", M.long_date("date"))


# ------------------------------------------------------------- dimensions


def fighters_clean(profiles: DataFrame) -> DataFrame:
    """Profiles -> fighters dimension with parsed measures, birth date and record."""
    p = profiles.dropDuplicates(["profile_url"])
    name = F.trim(F.col("fighter_name"))
    first = F.substring_index(name, " ", 1)
    rest = F.when(F.instr(name, " ") > 0, F.expr("substr(trim(fighter_name), instr(trim(fighter_name), ' ') + 1)"))
    return p.select(
        M.last_segment("profile_url").alias("fighter_id"),
        "profile_url",
        first.alias("first_name"),
        rest.alias("last_name"),
        M.missing_to_null("fighter_nickname").alias("nickname"),
        M.short_date(M.missing_to_null("dob")).alias("birth_date"),
        M.height_cm("height").alias("height_cm"),
        M.weight_lbs("weight").alias("weight_lbs"),
        M.inches_cm("reach").alias("reach_cm"),
        M.missing_to_null("stance").alias("stance"),
        *M.record_parts("fighter_record"),
    )


FIGHT_LOCATIONS_DIMENSION_SQL = """
WITH t AS (SELECT DISTINCT location FROM fight_rounds WHERE location IS NOT NULL),
p AS (SELECT string_split(location, ', ') AS parts FROM t),
q AS (
  SELECT trim(parts[1]) AS city,
         CASE WHEN len(parts) = 3 THEN trim(parts[2]) END AS state,
         CASE WHEN len(parts) >= 2 THEN trim(parts[-1]) END AS country
  FROM p
)
SELECT DISTINCT md5(coalesce(city, '') || '|' || coalesce(state, '') || '|' || coalesce(country, '')) AS location_id,
       city, state, country
FROM q"""


def locations_dim(rounds: DataFrame) -> DataFrame:
    """One row per distinct parsed (city, state, country) with its md5 id."""
    parts = rounds.select("location").where(F.col("location").isNotNull()).distinct().select(
        *M.location_parts("location")
    ).distinct()
    return parts.select(
        M.location_id(F.col("city"), F.col("state"), F.col("country")).alias("location_id"),
        "city", "state", "country",
    )


FIGHT_TIME_DIMENSION_SQL = f"""
WITH d AS (SELECT DISTINCT {_FIGHT_DATE} AS fight_date FROM fight_rounds)
SELECT fight_date, CAST(day(fight_date) AS INTEGER) AS day, CAST(weekofyear(fight_date) AS INTEGER) AS week,
       CAST(month(fight_date) AS INTEGER) AS month, CAST(year(fight_date) AS INTEGER) AS year,
       CAST(dayofweek(fight_date) + 1 AS INTEGER) AS weekday
FROM d WHERE fight_date IS NOT NULL"""


def time_dim(rounds: DataFrame) -> DataFrame:
    """One row per distinct parseable event date with its calendar parts."""
    d = rounds.select(M.long_date("date").alias("fight_date")).where(F.col("fight_date").isNotNull()).distinct()
    return d.select("fight_date", *date_parts("fight_date"))


def fights_fact(rounds: DataFrame) -> DataFrame:
    """One row per (fight, fighter, round) merging the two statistics tables.

    One conditional aggregate per key: totals come only from totals-table
    records (head NULL), strike details only from strike-table records, so the
    stale totals carried by strike-table records are never used.
    """
    tot = F.col("head").isNull()
    sig = F.col("head").isNotNull()

    def from_tot(c: F.Column) -> F.Column:
        return F.max(F.when(tot, c))

    def from_sig(c: F.Column) -> F.Column:
        return F.max(F.when(sig, c))

    parts = M.location_parts("location")
    r = rounds.select(
        "*",
        M.last_segment("fight_url").alias("fight_id"),
        M.last_segment("profile_url").alias("fighter_id"),
        M.last_segment("event_url").alias("event_id"),
        M.location_id(parts[0], parts[1], parts[2]).alias("location_id"),
        M.long_date("date").alias("fight_date"),
    )
    return r.groupBy("fight_id", "fighter_id", "round").agg(
        F.max("event_id").alias("event_id"),
        F.max("location_id").alias("location_id"),
        F.max("fight_date").alias("fight_date"),
        F.max("bout").alias("bout"),
        F.max("method").alias("method"),
        F.max("result").alias("result"),
        from_tot(F.col("kd").try_cast("int")).alias("kd"),
        from_tot(F.col("sub_att").try_cast("int")).alias("sub_att"),
        from_tot(F.col("rev").try_cast("int")).alias("rev"),
        from_tot(M.landed("td")).alias("td_landed"),
        from_tot(M.attempted("td")).alias("td_attempted"),
        from_tot(M.clock_seconds("ctrl")).alias("ctrl_seconds"),
        from_sig(M.landed("sig_str")).alias("sig_str_landed"),
        from_sig(M.attempted("sig_str")).alias("sig_str_attempted"),
        from_sig(M.landed("head")).alias("head_landed"),
        from_sig(M.landed("body")).alias("body_landed"),
        from_sig(M.landed("leg")).alias("leg_landed"),
    )


def fights_star_load(
    spark: SparkSession, records_root: str, profiles_path: str, out_root: str
) -> dict[str, str]:
    """Read raw scraped records and profiles, write fights, fighters, locations, time."""
    use_utc(spark)
    rounds = scan_json_records(spark, records_root, schemas.FIGHT_ROUND).dropDuplicates()
    profiles = scan_json_array(spark, profiles_path, schemas.FIGHTER_PROFILE)
    tables = {
        "fights": fights_fact(rounds),
        "fighters": fighters_clean(profiles),
        "locations": locations_dim(rounds),
        "time": time_dim(rounds),
    }
    return {n: write_parquet(df, f"{out_root}/{n}") for n, df in tables.items()}


def fighters_from_json(spark: SparkSession, profiles_path: str, out_path: str) -> DataFrame:
    """Fighters dimension from a JSON array file of profiles, stored as Parquet."""
    profiles = scan_json_array(spark, profiles_path, schemas.FIGHTER_PROFILE)
    return read_back(spark, write_parquet(fighters_clean(profiles), out_path))


# ---------------------------------------------------------------- queries


def fight_locations_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Locations dimension, stored as Parquet."""
    path = write_parquet(locations_dim(_rounds(spark, root)), work_path(spark, "locations"))
    return read_back(spark, path)


def fight_time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of event dates, stored as Parquet."""
    path = write_parquet(time_dim(_rounds(spark, root)), work_path(spark, "fight-time"))
    return read_back(spark, path)


WEIGHT_CLASS_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM fight_rounds),
b AS (
  SELECT fight_url, max(bout) AS bout, max(date) AS date, max(method) AS method, max(round) AS end_round
  FROM r GROUP BY fight_url
)
SELECT {_WEIGHT_CLASS} AS weight_class, CAST(year({_FIGHT_DATE}) AS INTEGER) AS year,
       count(*) AS bouts, count(*) FILTER (WHERE bout LIKE '% Title %') AS title_bouts,
       count(*) FILTER (WHERE starts_with(method, 'Decision')) AS decisions,
       (count(*) FILTER (WHERE starts_with(method, 'Decision')))::DOUBLE / count(*) AS decision_share,
       avg(end_round) AS avg_end_round
FROM b GROUP BY ALL"""


def weight_class_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per weight class and year: bouts, title bouts, decisions, share, mean end round."""
    b = bouts(_rounds(spark, root))
    dec = F.col("method").startswith("Decision")
    return b.groupBy(
        M.weight_class("bout").alias("weight_class"), F.year("fight_date").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("bouts"),
        F.count_if(F.col("bout").contains(" Title ")).alias("title_bouts"),
        F.count_if(dec).alias("decisions"),
        (F.count_if(dec) / F.count(F.lit(1))).alias("decision_share"),
        F.avg("end_round").alias("avg_end_round"),
    )


REFEREE_WORKLOAD_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM fight_rounds WHERE trim(referee) <> '')
SELECT trim(referee) AS referee, count(DISTINCT fight_url) AS bouts, count(DISTINCT event_url) AS events,
       min({_FIGHT_DATE}) AS first_date, max({_FIGHT_DATE}) AS last_date,
       count(DISTINCT fight_url) FILTER (WHERE starts_with(method, 'Decision')) AS decisions,
       count(DISTINCT fight_url) FILTER (WHERE bout LIKE '% Title %') AS title_bouts
FROM r GROUP BY 1"""


def referee_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per referee: bouts, events, first and last date, decisions, title bouts."""
    r = _rounds(spark, root).withColumn("_ref", F.trim("referee")).where(F.col("_ref") != "")
    r = r.withColumn("_d", M.long_date("date"))
    return r.groupBy(F.col("_ref").alias("referee")).agg(
        F.count_distinct("fight_url").alias("bouts"),
        F.count_distinct("event_url").alias("events"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
        F.count_distinct(F.when(F.col("method").startswith("Decision"), F.col("fight_url"))).alias("decisions"),
        F.count_distinct(F.when(F.col("bout").contains(" Title "), F.col("fight_url"))).alias("title_bouts"),
    )


FIGHT_METHODS_BY_YEAR_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM fight_rounds),
f AS (SELECT fight_url, max(date) AS date, max(method) AS method, max(round) AS end_round FROM r GROUP BY fight_url),
g AS (
  SELECT CAST(year({_FIGHT_DATE}) AS INTEGER) AS year, method, count(*) AS fights, avg(end_round) AS avg_end_round
  FROM f GROUP BY ALL
)
SELECT year, method, fights, avg_end_round, fights::DOUBLE / sum(fights) OVER (PARTITION BY year) AS share FROM g"""


def fight_methods_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year and finishing method: fights, mean end round, share of the year's fights."""
    b = bouts(_rounds(spark, root))
    g = b.groupBy(F.year("fight_date").alias("year"), "method").agg(
        F.count(F.lit(1)).alias("fights"), F.avg("end_round").alias("avg_end_round")
    )
    return g.withColumn("share", F.col("fights") / F.sum("fights").over(Window.partitionBy("year")))


FIGHTS_BY_COUNTRY_SQL = f"""
SELECT trim(regexp_extract(location, '(?:.*, )?(.*)$', 1)) AS country,
       count(DISTINCT event_url) AS events, count(DISTINCT fight_url) AS fights,
       min({_FIGHT_DATE}) AS first_date, max({_FIGHT_DATE}) AS last_date
FROM fight_rounds GROUP BY 1"""


def fights_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country of the event location: events, fights, first and last date."""
    r = _rounds(spark, root)
    country = F.trim(F.substring_index("location", ", ", -1))
    d = M.long_date("date")
    return r.groupBy(country.alias("country")).agg(
        F.count_distinct("event_url").alias("events"),
        F.count_distinct("fight_url").alias("fights"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )


FIGHTER_CAREER_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM fight_rounds),
s AS (
  SELECT *, TRY_CAST(regexp_extract(sig_str, '^\\s*(\\d+)\\s+of\\s+\\d+\\s*$', 1) AS BIGINT) AS a,
            TRY_CAST(regexp_extract(sig_str, '^\\s*\\d+\\s+of\\s+(\\d+)\\s*$', 1) AS BIGINT) AS b
  FROM r
)
SELECT {_LAST.format('profile_url')} AS fighter_id,
       count(DISTINCT fight_url) AS fights,
       count(DISTINCT fight_url) FILTER (WHERE result = 'W') AS wins,
       count(DISTINCT fight_url) FILTER (WHERE result = 'L') AS losses,
       count(DISTINCT fight_url) FILTER (WHERE result = 'D') AS draws,
       count(DISTINCT (fight_url, round)) AS rounds,
       coalesce(sum(a) FILTER (WHERE head IS NOT NULL), 0) AS sig_landed,
       coalesce(sum(b) FILTER (WHERE head IS NOT NULL), 0) AS sig_attempted,
       CASE WHEN coalesce(sum(b) FILTER (WHERE head IS NOT NULL), 0) = 0 THEN NULL
            ELSE sum(a) FILTER (WHERE head IS NOT NULL)::DOUBLE / sum(b) FILTER (WHERE head IS NOT NULL) END AS accuracy
FROM s GROUP BY 1"""


def fighter_career_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per fighter: fights, wins, losses, draws, rounds, significant strikes and accuracy."""
    r = _rounds(spark, root)
    sig = F.col("head").isNotNull()

    def fights_with(result: str) -> F.Column:
        return F.count_distinct(F.when(F.col("result") == result, F.col("fight_url")))

    g = r.groupBy(M.last_segment("profile_url").alias("fighter_id")).agg(
        F.count_distinct("fight_url").alias("fights"),
        fights_with("W").alias("wins"),
        fights_with("L").alias("losses"),
        fights_with("D").alias("draws"),
        F.count_distinct("fight_url", "round").alias("rounds"),
        F.coalesce(F.sum(F.when(sig, M.landed("sig_str"))), F.lit(0)).cast("bigint").alias("sig_landed"),
        F.coalesce(F.sum(F.when(sig, M.attempted("sig_str"))), F.lit(0)).cast("bigint").alias("sig_attempted"),
    )
    return g.withColumn(
        "accuracy", F.when(F.col("sig_attempted") != 0, F.col("sig_landed") / F.col("sig_attempted"))
    )


FIGHTER_AGE_AT_FIGHT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM fight_rounds),
s AS (SELECT fight_url, profile_url, max(date) AS date, max(result) AS result FROM r GROUP BY ALL),
p AS (SELECT DISTINCT ON (profile_url) profile_url,
             CAST(try_strptime(dob, '%b %d, %Y') AS DATE) AS birth_date FROM fighter_profiles),
j AS (SELECT s.*, {_FIGHT_DATE} AS fight_date, p.birth_date FROM s LEFT JOIN p USING (profile_url))
SELECT {_LAST.format('fight_url')} AS fight_id, {_LAST.format('profile_url')} AS fighter_id,
       fight_date, result, birth_date,
       CAST(year(fight_date) - year(birth_date)
            - CASE WHEN (month(fight_date), day(fight_date)) < (month(birth_date), day(birth_date)) THEN 1 ELSE 0 END
            AS INTEGER) AS age_years
FROM j"""


def age_years(birth: F.Column, on: F.Column) -> F.Column:
    """Whole years from birth to a date (a 29 February birthday counts from 1 March)."""
    before = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return (F.year(on) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def fighter_age_at_fight(spark: SparkSession, root: str) -> DataFrame:
    """Each fighter's age on the day of each bout, with the bout result."""
    r = _rounds(spark, root)
    sides = r.groupBy("fight_url", "profile_url").agg(
        F.max("date").alias("date"), F.max("result").alias("result")
    )
    prof = _profiles(spark, root).select(
        F.col("profile_url").alias("_p"), M.short_date(M.missing_to_null("dob")).alias("birth_date")
    )
    j = sides.join(prof, sides["profile_url"] == prof["_p"], "left")
    fd = M.long_date("date")
    return j.select(
        M.last_segment("fight_url").alias("fight_id"),
        M.last_segment("profile_url").alias("fighter_id"),
        fd.alias("fight_date"),
        "result",
        "birth_date",
        age_years(F.col("birth_date"), fd).alias("age_years"),
    )


WEIGHT_CLASS_PHYSIQUE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM fight_rounds),
b AS (SELECT fight_url, max(bout) AS bout FROM r GROUP BY fight_url),
wf AS (SELECT DISTINCT {_WEIGHT_CLASS} AS weight_class, r.profile_url FROM (SELECT fight_url, profile_url FROM r) r JOIN b USING (fight_url)),
p AS (
  SELECT DISTINCT ON (profile_url) profile_url,
    CASE WHEN regexp_matches(height, '^\\s*(\\d+)''\\s*(?:(\\d+)\\s*")?\\s*$') THEN
      CAST(round((CAST(regexp_extract(height, '^\\s*(\\d+)''', 1) AS INTEGER) * 12
        + coalesce(TRY_CAST(regexp_extract(height, '^\\s*\\d+''\\s*(\\d+)', 1) AS INTEGER), 0))::DECIMAL(12,0) * 2.54::DECIMAL(4,2)) AS INTEGER) END AS height_cm,
    CASE WHEN regexp_matches(reach, '^\\s*(\\d+)\\s*"\\s*$') THEN
      CAST(round(CAST(regexp_extract(reach, '(\\d+)', 1) AS INTEGER)::DECIMAL(12,0) * 2.54::DECIMAL(4,2)) AS INTEGER) END AS reach_cm
  FROM fighter_profiles
)
SELECT weight_class, count(*) AS fighters, avg(height_cm) AS avg_height_cm, avg(reach_cm) AS avg_reach_cm,
       count(reach_cm) AS fighters_with_reach
FROM wf LEFT JOIN p USING (profile_url) GROUP BY weight_class"""


def weight_class_physique(spark: SparkSession, root: str) -> DataFrame:
    """Per weight class: fighters, mean height and reach in cm, fighters with a reach."""
    r = _rounds(spark, root)
    b = bouts(r).select("fight_url", M.weight_class("bout").alias("weight_class"))
    wf = r.select("fight_url", "profile_url").distinct().join(b, "fight_url").select(
        "weight_class", "profile_url"
    ).distinct()
    prof = _profiles(spark, root).select(
        F.col("profile_url").alias("_p"),
        M.height_cm("height").alias("height_cm"),
        M.inches_cm("reach").alias("reach_cm"),
    )
    j = wf.join(prof, wf["profile_url"] == prof["_p"], "left")
    return j.groupBy("weight_class").agg(
        F.count(F.lit(1)).alias("fighters"),
        F.avg("height_cm").alias("avg_height_cm"),
        F.avg("reach_cm").alias("avg_reach_cm"),
        F.count("reach_cm").alias("fighters_with_reach"),
    )


STANCE_MATCHUP_RESULTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM fight_rounds),
ok AS (SELECT fight_url FROM r GROUP BY fight_url HAVING count(DISTINCT profile_url) = 2),
sides AS (SELECT fight_url, profile_url, max(result) AS result FROM r WHERE fight_url IN (SELECT fight_url FROM ok) GROUP BY ALL),
p AS (SELECT DISTINCT ON (profile_url) profile_url, stance FROM fighter_profiles),
st AS (
  SELECT s.*, CASE WHEN p.stance IS NULL OR trim(p.stance) = '' THEN 'unknown' ELSE trim(p.stance) END AS stance
  FROM sides s LEFT JOIN p USING (profile_url)
)
SELECT a.stance, b.stance AS opponent_stance, count(*) AS bouts,
       count(*) FILTER (WHERE a.result = 'W') AS wins, count(*) FILTER (WHERE a.result = 'L') AS losses,
       count(*) FILTER (WHERE a.result = 'D') AS draws,
       (count(*) FILTER (WHERE a.result = 'W'))::DOUBLE / count(*) AS win_rate
FROM st a JOIN st b ON a.fight_url = b.fight_url AND a.profile_url <> b.profile_url
GROUP BY ALL"""


def stance_matchup_results(spark: SparkSession, root: str) -> DataFrame:
    """Per ordered (stance, opponent stance): bouts, wins, losses, draws, win rate.

    Each two-fighter bout is reduced to its two sides by one aggregate
    (min_by / max_by on the profile url), so no bout is joined with itself.
    """
    r = _rounds(spark, root)
    prof = _profiles(spark, root).select(F.col("profile_url").alias("_p"), F.trim("stance").alias("_st"))
    sides = r.groupBy("fight_url", "profile_url").agg(F.max("result").alias("result"))
    sides = sides.join(prof, sides["profile_url"] == prof["_p"], "left").select(
        "fight_url", "profile_url", "result",
        F.when(F.col("_st").isNull() | (F.col("_st") == ""), F.lit("unknown")).otherwise(F.col("_st")).alias("stance"),
    )
    side = F.struct("profile_url", "stance", "result")
    pairs = sides.groupBy("fight_url").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(side, F.col("profile_url")).alias("a"),
        F.max_by(side, F.col("profile_url")).alias("b"),
    ).where(F.col("_n") == 2)
    both = pairs.select(
        F.col("a.stance").alias("stance"), F.col("b.stance").alias("opponent_stance"), F.col("a.result").alias("result")
    ).unionByName(pairs.select(
        F.col("b.stance").alias("stance"), F.col("a.stance").alias("opponent_stance"), F.col("b.result").alias("result")
    ))
    return both.groupBy("stance", "opponent_stance").agg(
        F.count(F.lit(1)).alias("bouts"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.count_if(F.col("result") == "D").alias("draws"),
    ).withColumn("win_rate", F.col("wins") / F.col("bouts"))


DQ_FOREIGN_KEY_ORPHANS_SQL = """
SELECT profile_url, count(*) AS records, count(DISTINCT fight_url) AS fights
FROM fight_rounds r
WHERE profile_url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fighter_profiles p WHERE p.profile_url = r.profile_url)
GROUP BY profile_url"""


def dq_foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Fight records whose fighter has no scraped profile: records and fights per url."""
    use_utc(spark)
    r = read_table(spark, root, "fight_rounds")
    p = read_table(spark, root, "fighter_profiles")
    return fk_orphans(r, p, "profile_url", "fight_url")


FIGHTERS_DIMENSION_SQL = """
WITH p AS (SELECT DISTINCT ON (profile_url) * FROM fighter_profiles)
SELECT regexp_extract(profile_url, '([^/]*)$', 1) AS fighter_id, profile_url,
       split_part(trim(fighter_name), ' ', 1) AS first_name,
       CASE WHEN position(' ' IN trim(fighter_name)) > 0
            THEN substr(trim(fighter_name), position(' ' IN trim(fighter_name)) + 1) END AS last_name,
       CASE WHEN trim(fighter_nickname) IN ('--', '') THEN NULL ELSE fighter_nickname END AS nickname,
       CAST(try_strptime(dob, '%b %d, %Y') AS DATE) AS birth_date,
       CASE WHEN regexp_matches(height, '^\\s*(\\d+)''\\s*(?:(\\d+)\\s*")?\\s*$') THEN
         CAST(round((CAST(regexp_extract(height, '^\\s*(\\d+)''', 1) AS INTEGER) * 12
           + coalesce(TRY_CAST(regexp_extract(height, '^\\s*\\d+''\\s*(\\d+)', 1) AS INTEGER), 0))::DECIMAL(12,0) * 2.54::DECIMAL(4,2)) AS INTEGER) END AS height_cm,
       TRY_CAST(regexp_extract(weight, '^\\s*(\\d+)\\s*lbs\\.?\\s*$', 1) AS INTEGER) AS weight_lbs,
       CASE WHEN regexp_matches(reach, '^\\s*(\\d+)\\s*"\\s*$') THEN
         CAST(round(CAST(regexp_extract(reach, '(\\d+)', 1) AS INTEGER)::DECIMAL(12,0) * 2.54::DECIMAL(4,2)) AS INTEGER) END AS reach_cm,
       CASE WHEN trim(stance) IN ('--', '') THEN NULL ELSE stance END AS stance,
       TRY_CAST(regexp_extract(fighter_record, 'Record:\\s*(\\d+)-(\\d+)-(\\d+)', 1) AS INTEGER) AS wins,
       TRY_CAST(regexp_extract(fighter_record, 'Record:\\s*(\\d+)-(\\d+)-(\\d+)', 2) AS INTEGER) AS losses,
       TRY_CAST(regexp_extract(fighter_record, 'Record:\\s*(\\d+)-(\\d+)-(\\d+)', 3) AS INTEGER) AS draws,
       CASE WHEN regexp_matches(fighter_record, 'Record:\\s*(\\d+)-(\\d+)-(\\d+)') THEN
         coalesce(TRY_CAST(regexp_extract(fighter_record, '\\(\\s*(\\d+)\\s*NC\\s*\\)', 1) AS INTEGER), 0) END AS no_contest
FROM p"""


def fighters_dimension_table(spark: SparkSession, root: str) -> DataFrame:
    """Fighters dimension straight from the stored profile table, stored as Parquet."""
    use_utc(spark)
    profiles = read_table(spark, root, "fighter_profiles")
    return read_back(spark, write_parquet(fighters_clean(profiles), work_path(spark, "fighters")))


def fighter_rate_stats(spark: SparkSession, root: str) -> DataFrame:
    """Career rates per fighter: strikes per minute, takedowns per 15 minutes, and defence.

    Records are summed per bout and fighter first; an opponent's figures are the
    bout's sums less the fighter's own, so bouts are not joined with themselves.
    """
    clock = F.split(F.regexp_extract("time_format", r"\(([\d-]+)\)", 1), "-")
    strikes, takedowns = F.col("head").isNotNull(), F.col("head").isNull()
    sums = {
        "hit": F.when(strikes, M.landed("sig_str")), "tried": F.when(strikes, M.attempted("sig_str")),
        "down": F.when(takedowns, M.landed("td")), "shot": F.when(takedowns, M.attempted("td")),
    }
    sides = _rounds(spark, root).where("profile_url is not null").groupBy("fight_url", "profile_url").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(k) for k, c in sums.items()),
        F.max("round").alias("last"), F.max(M.clock_seconds("time")).alias("seconds"), F.max(clock).alias("clock"),
    )
    bout = Window.partitionBy("fight_url")
    sides = sides.select(
        "profile_url", *sums, *((F.sum(k).over(bout) - F.col(k)).alias(f"their_{k}") for k in sums),
        F.count("*").over(bout).alias("fighters"), F.max("last").over(bout).alias("last"), "seconds", "clock",
    ).where("fight_url is not null and fighters = 2")
    earlier = F.expr("aggregate(slice(clock, 1, greatest(last - 1, 0)), 0, (a, x) -> a + try_cast(x as int))")
    g = sides.groupBy(M.last_segment("profile_url").alias("fighter_id")).agg(
        F.count("*").alias("bouts"), F.sum(F.col("seconds") / 60 + earlier).alias("minutes"),
        *(F.sum(c).alias(c) for k in sums for c in (k, f"their_{k}")),
    )
    minutes = F.nullif("minutes", F.lit(0.0))
    return g.select(
        "fighter_id", "bouts", "minutes",
        (F.col("hit") / minutes).alias("landed_per_min"), (F.col("their_hit") / minutes).alias("absorbed_per_min"),
        (1 - F.col("their_hit") / F.nullif("their_tried", F.lit(0))).alias("strike_defence"),
        (15 * F.col("down") / minutes).alias("takedowns_per_15"),
        (1 - F.col("their_down") / F.nullif("their_shot", F.lit(0))).alias("takedown_defence"),
    )


FIGHTER_RATE_STATS_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM fight_rounds
), b AS (
  SELECT fight_url, max(round) AS last, max(time) AS time,
         string_split(regexp_extract(max(time_format), '\\(([0-9-]+)\\)', 1), '-') AS clock
  FROM r GROUP BY 1 HAVING count(DISTINCT profile_url) = 2
), m AS (
  SELECT fight_url, CAST(string_split(time, ':')[1] AS INTEGER) + CAST(string_split(time, ':')[2] AS INTEGER) / 60
         + coalesce(list_sum(list_transform(clock[1:last - 1], lambda x: CAST(x AS INTEGER))), 0) AS minutes
  FROM b
), s AS (
  SELECT fight_url, profile_url, head IS NOT NULL AS strikes,
         TRY_CAST(string_split(CASE WHEN head IS NULL THEN td ELSE sig_str END, ' of ')[1] AS INTEGER) AS landed,
         TRY_CAST(string_split(CASE WHEN head IS NULL THEN td ELSE sig_str END, ' of ')[2] AS INTEGER) AS tried
  FROM r JOIN m USING (fight_url)
), f AS (
  SELECT DISTINCT fight_url, profile_url FROM s WHERE profile_url IS NOT NULL
), t AS (
  SELECT f.profile_url,
    coalesce(sum(landed) FILTER (WHERE strikes AND s.profile_url = f.profile_url), 0) AS hit,
    coalesce(sum(landed) FILTER (WHERE strikes AND s.profile_url <> f.profile_url), 0) AS taken,
    coalesce(sum(tried) FILTER (WHERE strikes AND s.profile_url <> f.profile_url), 0) AS faced,
    coalesce(sum(landed) FILTER (WHERE NOT strikes AND s.profile_url = f.profile_url), 0) AS down,
    coalesce(sum(landed) FILTER (WHERE NOT strikes AND s.profile_url <> f.profile_url), 0) AS fell,
    coalesce(sum(tried) FILTER (WHERE NOT strikes AND s.profile_url <> f.profile_url), 0) AS shot
  FROM f JOIN s USING (fight_url) GROUP BY 1
), c AS (
  SELECT profile_url, count(*) AS bouts, sum(minutes) AS minutes FROM f JOIN m USING (fight_url) GROUP BY 1
)
SELECT regexp_extract(profile_url, '([^/]*)$', 1) AS fighter_id, bouts, minutes,
       hit / minutes AS landed_per_min, taken / minutes AS absorbed_per_min, 1 - taken / nullif(faced, 0) AS strike_defence,
       15 * down / minutes AS takedowns_per_15, 1 - fell / nullif(shot, 0) AS takedown_defence
FROM t JOIN c USING (profile_url)"""


def fighter_form_before_fight(spark: SparkSession, root: str) -> DataFrame:
    """What each fighter brought into every bout: record, winning streak, layoff, striking accuracy.

    Only bouts on earlier dates count, so a row never changes once its day has passed and
    can train a forecast. One pass in date order per fighter, no bout is paired with another.
    """
    strikes = F.col("head").isNotNull()
    sides = bout_sides(
        _rounds(spark, root),
        F.sum(F.when(strikes, M.landed("sig_str"))).alias("hit"), F.sum(F.when(strikes, M.attempted("sig_str"))).alias("tried"),
    )
    career = Window.partitionBy("fighter_id").orderBy("day")
    before = career.rangeBetween(Window.unboundedPreceding, -1)
    won = F.count_if(F.col("result") == "W")
    # Wins up to and including the day of the last bout that was not won.
    wins_then = F.max(F.when(F.col("result") != "W", F.col("wins_by_day"))).over(before)
    return sides.withColumn("wins_by_day", won.over(career)).select(
        M.last_segment("fight_url").alias("fight_id"), "fighter_id", "opponent_id",
        F.date_from_unix_date("day").alias("fight_date"), "result",
        F.count("*").over(before).alias("bouts_before"), won.over(before).alias("wins_before"),
        F.count_if(F.col("result") == "L").over(before).alias("losses_before"),
        (won.over(before) - F.coalesce(wins_then, F.lit(0))).alias("win_streak"),
        (F.col("day") - F.max("day").over(before)).alias("days_since_last"),
        (F.sum("hit").over(before) / F.nullif(F.sum("tried").over(before), F.lit(0))).alias("strike_accuracy"),
    )


FIGHTER_FORM_BEFORE_FIGHT_SQL = f"""
WITH r AS (
  SELECT DISTINCT *, {_FIGHT_DATE} AS day, {_LAST.format("profile_url")} AS me FROM fight_rounds
), ok AS (
  SELECT fight_url FROM r GROUP BY 1
  HAVING count(DISTINCT day) = 1 AND count(day) = count(*) AND count(DISTINCT me) = 2 AND count(me) = count(*)
     AND count(DISTINCT (me, result)) = 2
), s AS (
  SELECT fight_url, me, any_value(day) AS day, any_value(result) AS result,
         sum(TRY_CAST(string_split(sig_str, ' of ')[1] AS INTEGER)) FILTER (WHERE head IS NOT NULL) AS hit,
         sum(TRY_CAST(string_split(sig_str, ' of ')[2] AS INTEGER)) FILTER (WHERE head IS NOT NULL) AS tried
  FROM r SEMI JOIN ok USING (fight_url) GROUP BY ALL
), past AS (
  SELECT a.fight_url, a.me, b.day, b.result, b.hit, b.tried FROM s a JOIN s b ON a.me = b.me AND b.day < a.day
), lost AS (SELECT fight_url, me, max(day) AS day FROM past WHERE result <> 'W' GROUP BY ALL)
SELECT {_LAST.format("s.fight_url")} AS fight_id, s.me AS fighter_id, any_value(o.me) AS opponent_id, s.day AS fight_date, s.result,
       count(p.day) AS bouts_before, count(p.day) FILTER (WHERE p.result = 'W') AS wins_before,
       count(p.day) FILTER (WHERE p.result = 'L') AS losses_before,
       count(p.day) FILTER (WHERE p.result = 'W' AND (l.day IS NULL OR p.day > l.day)) AS win_streak,
       CAST(s.day - max(p.day) AS INTEGER) AS days_since_last, sum(p.hit) / nullif(sum(p.tried), 0) AS strike_accuracy
FROM s JOIN s o ON o.fight_url = s.fight_url AND o.me <> s.me
LEFT JOIN past p ON p.fight_url = s.fight_url AND p.me = s.me LEFT JOIN lost l ON l.fight_url = s.fight_url AND l.me = s.me
GROUP BY s.fight_url, s.me, s.day, s.result"""
