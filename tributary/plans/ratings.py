"""Elo ratings of fighters, carried through every bout in date order.

A rating depends on all earlier dates of both fighters. Instead of one Spark step
per date, all careers are rated at once: each fighter is carried through all own bouts
against assumed ratings of the opponents, and the results are the next assumption. As
own earlier bouts are never assumed, errors shrink with every pass however long a career
is, and the number of passes hardly grows with the number of dates or bouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions import measures as M
from tributary.session import shared_root, use_utc
from tributary.sources.tables import read_table

START, STEP, SPREAD = 1500.0, 32.0, 400.0
SETTLED = 1e-9
PASSES_PER_JOB = 4


def bout_sides(records: DataFrame, *figures: Column) -> DataFrame:
    """(fight_url, fighter_id, opponent_id, day, result, *figures) for both fighters of every clear bout.

    A bout is clear if all its records give one date and exactly two fighters, each with one
    result. ``figures`` are aggregates over a fighter's records of the bout.
    """
    day = F.unix_date(M.long_date("date"))
    sides = records.where("fight_url is not null").groupBy("fight_url", M.last_segment("profile_url").alias("fighter_id")).agg(
        F.min(day).alias("day"), F.max(day).alias("last_day"), F.bool_and(day.isNotNull()).alias("dated"),
        F.min("result").alias("result"), F.max("result").alias("other_result"), F.bool_and(F.col("result").isNotNull()).alias("known"),
        *figures,
    )
    bout = Window.partitionBy("fight_url")
    single = F.col("known") & (F.col("result") == F.col("other_result")) & F.col("fighter_id").isNotNull()
    clear = (
        (F.count("*").over(bout) == 2) & F.bool_and(single & F.col("dated")).over(bout)
        & (F.min("day").over(bout) == F.max("last_day").over(bout))
    )
    first, second = F.min("fighter_id").over(bout), F.max("fighter_id").over(bout)
    opponent = F.when(F.col("fighter_id") == first, second).otherwise(first)
    return sides.withColumn("clear", clear).withColumn("opponent_id", opponent).where("clear").drop(
        "clear", "last_day", "dated", "other_result", "known"
    )


def counted_sides(records: DataFrame) -> DataFrame:
    """(fight_url, fighter_id, day, score) for both fighters of every clear bout that was won or drawn.

    ``score`` is 1, 0.5 or 0.
    """
    bout = Window.partitionBy("fight_url")
    results = F.concat(F.min("result").over(bout), F.max("result").over(bout))
    score = F.when(F.col("result") == "W", 1.0).when(F.col("result") == "D", 0.5).otherwise(0.0)
    return bout_sides(records).withColumn("results", results).where(F.col("results").isin("LW", "DD")).select(
        "fight_url", "fighter_id", "day", score.alias("score")
    )


def gain(before: Column, rival: Column, score: Column) -> Column:
    """What a fighter rated ``before`` gains by a bout with one rated ``rival``."""
    return STEP * (score - 1 / (1 + F.pow(F.lit(10.0), (rival - before) / SPREAD)))


def with_rivals(sides: DataFrame) -> DataFrame:
    """``rival`` of each side of a bout: the other side's ``before``."""
    bout = Window.partitionBy("fight_url").orderBy("fighter_id")
    return sides.withColumn("rival", F.coalesce(F.lag("before").over(bout), F.lead("before").over(bout)))


def ratings_before(bouts: Column) -> Column:
    """The rating held before each of one fighter's ``bouts``, which are in date order and name each ``rival``'s."""
    start = F.struct(
        F.lit(None).cast("int").alias("day"), F.lit(START).alias("before"), F.lit(START).alias("after"),
        F.array().cast("array<double>").alias("befores"),
    )

    def fight(held: Column, bout: Column) -> Column:
        before = F.when(held["day"].eqNullSafe(bout["day"]), held["before"]).otherwise(held["after"])
        return F.struct(
            bout["day"].alias("day"), before.alias("before"),
            (held["after"] + gain(before, bout["rival"], bout["score"])).alias("after"),
            F.concat(held["befores"], F.array(before)).alias("befores"),
        )

    return F.aggregate(bouts, start, fight, lambda held: held["befores"])


def rated_sides(sides: DataFrame) -> DataFrame:
    """``sides`` with the rating ``before`` and the ``gain`` of each bout, once passes change nothing any more."""
    shared_root(sides.sparkSession)
    sides = with_rivals(sides.withColumn("before", F.lit(START)))
    bout = F.struct("day", "fight_url", "score", "rival", F.col("before").alias("assumed"))
    while True:
        for _ in range(PASSES_PER_JOB):
            careers = sides.groupBy("fighter_id").agg(F.sort_array(F.collect_list(bout)).alias("bout"))
            rated = careers.withColumn("before", ratings_before(F.col("bout")))
            sides = with_rivals(rated.select("fighter_id", F.inline(F.arrays_zip("bout", "before"))).select("fighter_id", "bout.*", "before"))
        sides = sides.checkpoint()
        moved = sides.agg(F.max(F.abs(F.col("before") - F.col("assumed")))).first()[0]
        if moved is None or moved < SETTLED:
            return sides.withColumn("gain", gain(F.col("before"), F.col("rival"), F.col("score"))).drop("assumed", "rival")


def ratings(records: DataFrame) -> DataFrame:
    """One row per fighter with a counted bout: rating, peak_rating, bouts, last_fight.

    All bouts of a date use the ratings held before it; ``peak_rating`` is the greatest
    rating held after a date with a bout. Repeated records change nothing.
    """
    rated = rated_sides(counted_sides(records))
    days = rated.groupBy("fighter_id", "day").agg(
        (F.max("before") + F.sum("gain")).alias("after"), F.count("*").alias("bouts")
    )
    return days.groupBy("fighter_id").agg(
        F.max_by("after", "day").alias("rating"), F.max("after").alias("peak_rating"),
        F.sum("bouts").alias("bouts"), F.date_from_unix_date(F.max("day")).alias("last_fight"),
    )


def fighter_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Fighters ranked by strength of opposition: Elo ratings over all bouts."""
    use_utc(spark)
    return ratings(read_table(spark, root, "fight_rounds"))
