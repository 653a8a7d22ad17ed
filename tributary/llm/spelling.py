"""Spelling variants: words one edit apart, each led to the form that is written far more often.

One edit leaves the first or the last part of a word whole, so words meet by those
parts. Words that met are compared as dense tiles of padded code points: if their common
prefix and common suffix together reach the longer length minus one, a single
edit separates them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import stored

TILE = 32_768  # letters in one block of a tile
CELLS = 8_000_000  # letters compared at once
TILE_KEY = ["short", "front", "key", "tile"]
FOUND = "word string, near long, near_n long, near_word string"


def letter_runs(text: str | Column, least: int) -> Column:
    """All maximal runs of at least ``least`` letters a-z and \\u00C0-\\u00FF, with A-Z lower-cased."""
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(plain, F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))


def parts_in_common(words: DataFrame) -> DataFrame:
    """``words`` (word, n) once per part by which an edited neighbour can be met.

    ``short`` is the length of the shorter word of the pairs sought, ``head`` the number
    of its first letters that may be shared; behind an edit the rest is shared.
    """
    short = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short")
    sized = words.select("word", "n", short).withColumn("head", F.floor(F.col("short") / 2).cast("int"))
    first = F.substring("word", F.lit(1), F.col("head"))
    last = F.when(F.col("short") > F.col("head"), F.expr("right(word, short - head)")).otherwise("")
    part = lambda front, text: F.struct(F.lit(front).alias("front"), F.xxhash64("short", text).alias("key"))
    met = sized.select("*", F.explode(F.array(part(True, first), part(False, last))).alias("part"))
    return met.select("word", "n", "short", "head", "part.front", "part.key")


def tiles(met: DataFrame, size: int = TILE) -> DataFrame:
    """Deal large groups into several tasks: every two of a group's blocks of about ``size`` letters make a tile.

    ``own`` marks words in the tile of their block with itself.
    """
    met = stored(met)
    blocks = F.least(F.ceil(F.sum(F.length("word")) / size), F.count("*")).cast("int")
    large = met.groupBy("front", "key").agg(blocks.alias("blocks")).where("blocks > 1")
    dealt = met.join(large, ["front", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.select("*", others.alias("other")).select(
        "word", "n", "short", "head", "front", "key", "block",
        (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("tile"),
        (F.col("other") == F.col("block")).alias("own"),
    )


def code_points(words: list[str], right: bool) -> np.ndarray:
    """Matrix of code points, one word per row, padded with zeros behind or (``right``) before the word."""
    width = max(1, *map(len, words))
    text = "".join(w.rjust(width, "\0") if right else w.ljust(width, "\0") for w in words)
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), width)


def tile_starts(rows: dict[str, list]) -> list[int]:
    tile = list(zip(*(rows[c] for c in TILE_KEY)))
    return [k for k in range(len(tile)) if k == 0 or tile[k] != tile[k - 1]]


def compared(rows: dict[str, list]) -> pa.RecordBatch:
    """Near words of every word of whole tiles, which come one after the other, most frequent words first."""
    words = rows["word"]
    front, fore = np.array(rows["front"]), code_points(words, False)
    back, length = code_points(words, True)[:, ::-1], np.array([len(w) for w in words])
    short, head, block, own = (np.array(rows[c]) for c in ("short", "head", "block", "own"))
    starts = np.array([*tile_starts(rows), len(words)])
    ends = np.repeat(starts[1:], np.diff(starts))
    partners = ends - np.arange(len(words)) - 1
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    upto = np.concatenate([[0], np.cumsum(partners)])
    at = 0
    while at < len(words):
        stop = max(at + 1, int(np.searchsorted(upto, upto[at] + CELLS // fore.shape[1], "right")) - 1)
        a = np.repeat(np.arange(at, stop), partners[at:stop])
        b = a + 1 + np.arange(len(a)) - (upto[a] - upto[at])
        fit = (length[a] + length[b] <= 2 * short[a] + 1) & (own[a] | (block[a] != block[b]))
        a, b = a[fit], b[fit]
        alike = fore[a] == fore[b]
        prefix = np.where(alike.all(1), alike.shape[1], alike.argmin(1))
        alike = back[a] == back[b]
        suffix = np.where(alike.all(1), alike.shape[1], alike.argmin(1))
        # A pair that shares both parts counts where its first part meets.
        close = (prefix + suffix >= np.maximum(length[a], length[b]) - 1) & (front[a] == (prefix >= head[a]))
        a, b = a[close], b[close]
        np.add.at(near, a, 1)
        np.add.at(near, b, 1)
        np.minimum.at(best, a, b)
        np.minimum.at(best, b, a)
        at = stop
    has = np.flatnonzero(near)
    return pa.RecordBatch.from_arrays([
        pa.array([words[k] for k in has], pa.string()), pa.array(near[has], pa.int64()),
        pa.array([rows["n"][k] for k in best[has]], pa.int64()), pa.array([words[k] for k in best[has]], pa.string()),
    ], names=["word", "near", "near_n", "near_word"])


def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """compared() over sorted rows, as many whole tiles at a time as fit CELLS; a tile cut by the end of a batch waits for the next one."""
    waiting: dict[str, list] = {}
    for batch in batches:
        rows = {c: waiting.get(c, []) + v for c, v in batch.to_pydict().items()}
        starts, begin = tile_starts(rows), 0
        for start, after in zip(starts, starts[1:]):
            # Words come by length, so the tile's last word is about as long as any before it.
            if (after - begin) * (rows["short"][start] + 1) > CELLS and start > begin:
                yield compared({c: v[begin:start] for c, v in rows.items()})
                begin = start
        if starts and starts[-1] > begin:
            yield compared({c: v[begin : starts[-1]] for c, v in rows.items()})
            begin = starts[-1]
        waiting = {c: v[begin:] for c, v in rows.items()}
    if waiting.get("word"):
        yield compared(waiting)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form), following each form's own form to the last one.

    Each pass doubles the steps taken, so chains as long as counts allow need a few passes.
    """
    at = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(at.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        at = moved.drop("moved")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n; no word twice).

    Words are near if one inserted, deleted or replaced code point separates them.
    ``form`` is the near word of largest n (ties: first by code point) if that is at
    least ``times`` the word's own, else null; ``root`` is where following forms ends;
    ``n_near`` counts near words. Null words and counts are left out, other columns
    ignored; no words give an empty table.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in circles")
    words = stored(words.select("word", F.col("n").cast("bigint").alias("n")).where("word is not null and n is not null"))
    laid = tiles(parts_in_common(words)).repartition(*TILE_KEY)
    laid = laid.sortWithinPartitions(*TILE_KEY, F.desc("n"), "word")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("w")))
    near = laid.mapInArrow(compare_tiles, FOUND).groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("best"))
    form = lambda c: F.when(F.col("m") >= times * F.col("n"), F.col(c))
    out = words.join(near.select("word", "n_near", F.col("best.w"), (-F.col("best.less")).alias("m")), "word", "left")
    out = stored(out.select("word", form("w").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form("m").alias("form_n")))
    led = roots(out.where("form is not null"))
    return out.join(led, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
