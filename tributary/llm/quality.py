"""Document quality from positive and unlabelled examples.

Trusted good documents and a sample of plain web text train a small network by
minimising the non-negative unbiased risk: the loss of the web text as negatives,
less the part that good documents in it must cause, never below zero. How much of
the web text is good (the class prior) is estimated from an audited sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tributary.sources.tables import read_table

POSITIVES, UNLABELLED = 5_000, 10_000


def features(text: str | None) -> np.ndarray:
    """Shape of a whole text: shares of its bytes, and how varied its words and lines are."""
    raw = (text or "").encode()
    n = max(1, len(raw))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / n
    words, lines = raw.split(), raw.split(b"\n")
    w = max(1, len(words))
    varied = [len(set(words)) / w, len(set(words)) / w**0.7, len(set(lines)) / len(lines), len(raw) / w / 10, np.log1p(w) / 5]
    return np.concatenate([np.sqrt(counts[:128]), [counts[128:].sum()], varied]).astype(np.float32)


def train(good: np.ndarray, web: np.ndarray, prior: float, hidden: int = 24, epochs: int = 40) -> dict[str, np.ndarray]:
    """Fit one hidden layer by the non-negative unbiased risk with logistic loss (Adam, fixed seed)."""
    rng = np.random.default_rng(7)
    every = np.concatenate([good, web])
    mean, scale = every.mean(0), every.std(0) + 0.01
    good, web = (good - mean) / scale, (web - mean) / scale
    d = good.shape[1]
    p = [rng.normal(0, d**-0.5, (d, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    m, v, step = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p], 0
    batches = max(1, len(web) // 500)
    for _ in range(epochs):
        parts = zip(np.array_split(rng.permutation(len(good)), batches), np.array_split(rng.permutation(len(web)), batches))
        for a, b in parts:
            if not len(a) or not len(b):
                continue
            x = np.concatenate([good[a], web[b]])
            h = np.tanh(x @ p[0] + p[1])
            g = h @ p[2] + p[3]
            s, loss = 1 / (1 + np.exp(-np.clip(g, -30, 30))), np.logaddexp(0, g)
            na, nb = len(a), len(b)
            as_negative = np.concatenate([-prior * s[:na] / na, s[na:] / nb])
            if loss[na:].mean() - prior * loss[:na].mean() >= 0:
                dg = as_negative.copy()
                dg[:na] += prior * (s[:na] - 1) / na
            else:  # the estimate fell below zero: undo the overfit
                dg = -as_negative
            dh = np.outer(dg, p[2]) * (1 - h * h)
            grads = [x.T @ dh + 1e-4 * p[0], dh.sum(0), h.T @ dg, np.array([dg.sum()])]
            step += 1
            for i, gr in enumerate(grads):
                m[i], v[i] = 0.9 * m[i] + 0.1 * gr, 0.999 * v[i] + 0.001 * gr * gr
                p[i] = p[i] - 0.005 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    return {"mean": mean, "scale": scale, "w1": p[0], "b1": p[1], "w2": p[2], "b2": p[3]}


def apply(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Probability of the positive class."""
    g = np.tanh((x - model["mean"]) / model["scale"] @ model["w1"] + model["b1"]) @ model["w2"] + model["b2"]
    return 1 / (1 + np.exp(-np.clip(g, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> dict | None:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0/1).

    At most ``positives`` trusted documents and ``unlabelled`` others, picked by
    hash, are used. The prior is the share of 1 among the labels, which audit a
    sample of the same web text. Without any positive label there is no model.
    """
    audit = labels.where("quality is not null").agg(F.avg("quality")).first()[0]
    if not audit:
        return None
    pick = F.xxhash64("doc_id")
    good = labels.where("quality = 1").select("doc_id").distinct().orderBy(pick, "doc_id").limit(positives)
    web = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(pick, "doc_id").limit(unlabelled)
    chosen = good.withColumn("web", F.lit(False)).unionAll(web.withColumn("web", F.lit(True)))

    def make(batches):
        for batch in batches:
            rows = [features(t.as_py()).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["web"], pa.array(rows, pa.binary())], names=["web", "x"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("web", "text").mapInArrow(make, "web boolean, x binary").collect()
    sides = [[np.frombuffer(r.x, np.float32) for r in rows if r.web is w] for w in (False, True)]
    if not all(sides):
        return None
    return train(*(np.array(sorted(map(tuple, s))) for s in sides), prior=min(float(audit), 0.99))


def score(docs: DataFrame, model: dict | None, column: str = "score") -> DataFrame:
    """``docs`` with a ``column`` (0 to 1, higher is better) made from the text alone.

    Null counts as the empty text. Without a model every score is 0.5. A column
    of the same name is replaced; all others are kept.
    """
    docs = docs.drop(column)
    schema = StructType([*docs.schema.fields, StructField(column, DoubleType())])

    def add(batches):
        for batch in batches:
            found = [0.5] * len(batch)
            if model and len(batch):
                found = apply(model, np.array([features(t.as_py()) for t in batch["text"]]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, column])

    return docs.mapInArrow(add, schema)


def good_documents(docs: DataFrame, model: dict | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with their own columns."""
    column = "_".join(["score", *docs.columns])  # longer than any of them, so it is free
    return score(docs, model, column).where(F.col(column) >= least).drop(column)


def in_fold(held_out: int, folds: int):
    """Whether a document belongs to the fold kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit(docs.where(~in_fold(2, 4)), labels.where(~in_fold(2, 4)))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
