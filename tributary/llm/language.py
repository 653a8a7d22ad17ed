"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. The
forward algorithm adds up all ways to cut a word into pieces, so the score does
not hang on one tokenisation. Probabilities are learnt by expectation
maximisation over word counts. Words are scored once per Python worker.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import lru_cache
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.quality import in_fold
from tributary.llm.tokens import slices, tokenizer_path
from tributary.session import shared_root
from tributary.sources.tables import read_table

START = "▁"
UNKNOWN = 1e-9
MAX_REMEMBERED = 400_000
TRAINING_DOCUMENTS = 500


@lru_cache(maxsize=1)
def vocabulary(path: str) -> frozenset[str]:
    """Pieces of letters in a sentencepiece model, lower-cased."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return frozenset(p for p in pieces if p.strip(START).isalpha())


def letters(token: str) -> str:
    """The token's letters, lower-cased, after a word-start mark; empty if it has none."""
    token = token.lower()
    if not token.isalpha():
        token = "".join(c for c in token if c.isalpha())
    return START + token if token else ""


def forward(words: list[str], pieces: dict[str, int], chances: np.ndarray, longest: int) -> np.ndarray:
    """Log probability of words of one length, per language, over all their segmentations.

    ``pieces`` numbers the rows of ``chances`` (piece x language); row 0 is for no piece.
    """
    size = len(words[0])
    sums, lost = np.ones((size + 1, len(words), chances.shape[1])), np.zeros(len(words))
    for end in range(1, size + 1):
        sums[end] = UNKNOWN * sums[end - 1]
        for start in range(max(0, end - longest), end):
            row = [pieces.get(word[start:end], 0) for word in words]
            if any(row):
                sums[end] += sums[start] * chances[row]
        small = sums[end].max(axis=1) < 1e-100
        if small.any():  # keep long words in range
            sums[max(0, end - longest) : end + 1, small] *= 1e100
            lost[small] -= 100 * log(10)
    return np.log(np.maximum(sums[size], 1e-300)) + lost[:, None]


def expected_pieces(word: str, pieces: dict[str, float], longest: int) -> dict[str, float]:
    """How often each piece occurs in the word, on average over its segmentations."""
    size = len(word)
    left, steps = [1.0] + [0.0] * size, []
    for b in range(1, size + 1):
        low = max(0, b - longest)
        spans = [(a, word[a:b], left[a] * pieces.get(word[a:b], UNKNOWN if b == a + 1 else 0.0)) for a in range(low, b)]
        left[b] = total = sum(s[2] for s in spans)
        steps.append([(a, piece, x / total) for a, piece, x in spans if x])
        if total < 1e-100:  # keep long words in range
            left[low : b + 1] = [x * 1e100 for x in left[low : b + 1]]
    out: dict[str, float] = defaultdict(float)
    cuts = [0.0] * size + [1.0]  # how likely a piece ends there
    for b in range(size, 0, -1):
        for a, piece, share in steps[b - 1]:
            out[piece] += cuts[b] * share
            cuts[a] += cuts[b] * share
    return out


def fit(docs: DataFrame, model_file: str, per_language: int = TRAINING_DOCUMENTS, rounds: int = 3) -> dict[str, dict[str, float]]:
    """Piece probabilities per language from ``docs`` (doc_id, text, lang).

    Learns from about ``per_language`` documents of each language, picked by hash;
    rows without text or lang are left out. What comes back is bounded by the
    vocabulary times the languages.
    """
    shared_root(docs.sparkSession)
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = docs.groupBy("lang").agg(F.count("*").alias("n"))
    # Hash thresholds per language: no language is missed, however rare.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("n") < F.lit(per_language * 1_000_000)
    sample = docs.join(F.broadcast(sizes), "lang").where(share)

    def count(batches):
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found[lang].update(text.as_py().split())
            rows = Counter()
            for lang, tokens in found.items():
                for token, n in tokens.items():
                    rows[lang, letters(token)] += n
            rows = [(lang, word, n) for (lang, word), n in rows.items() if word]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "word", "n"])

    words = sample.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    # Few bytes but much work per row: spread over all cores, not by size.
    tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
    words = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).repartition(tasks).checkpoint()
    known: dict[str, dict[str, float]] = {}
    for _ in range(rounds):
        now = known

        def expect(batches, now=now):
            pieces = vocabulary(model_file)
            even = dict.fromkeys(pieces, 1 / len(pieces))
            longest = max(map(len, pieces))
            sums: dict[tuple[str, str], float] = defaultdict(float)
            for batch in batches:
                for lang, word, n in zip(*(batch[c].to_pylist() for c in ("lang", "word", "n"))):
                    for piece, x in expected_pieces(word, now.get(lang, even), longest).items():
                        if piece in pieces:
                            sums[lang, piece] += n * x
            if sums:
                keys = list(zip(*sums))
                yield pa.RecordBatch.from_arrays([pa.array(keys[0]), pa.array(keys[1]), pa.array(list(sums.values()))], names=["lang", "piece", "x"])

        rows = words.mapInArrow(expect, "lang string, piece string, x double").groupBy("lang", "piece").agg(F.sum("x").alias("x"))
        known = defaultdict(dict)
        for lang, piece, x in rows.collect():
            known[lang][piece] = x
        for lang, found in known.items():
            total = sum(found.values())
            known[lang] = {piece: x / total for piece, x in found.items() if x / total > 1e-9}
        known = dict(known)
    return known


class Scorer:
    """Scores texts in all learnt languages, each distinct token once."""

    def __init__(self, known: dict[str, dict[str, float]]):
        self.languages = sorted(known)
        names = sorted(set().union(*known.values()))
        self.pieces = {p: k + 1 for k, p in enumerate(names)}
        rows = [[known[k].get(p, UNKNOWN / 100) for k in self.languages] for p in names]
        self.chances = np.array([[0.0] * len(self.languages), *rows])
        self.longest = max(map(len, names), default=1)
        self.clear()

    def clear(self) -> None:
        self.at: dict[str, int] = {}
        self.rows = np.zeros((1024, len(self.languages)), dtype=np.float64)
        self.lettered = np.zeros(1024, dtype=bool)

    def learn(self, tokens: set[str]) -> None:
        if len(self.at) > MAX_REMEMBERED:
            self.clear()
        by_length: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for token in tokens.difference(self.at):
            k = self.at[token] = len(self.at)
            word = letters(token)
            if word and self.languages:
                by_length[len(word)].append((k, word))
        while len(self.rows) < len(self.at):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.lettered = np.concatenate([self.lettered, np.zeros_like(self.lettered)])
        for size, found in by_length.items():
            step = max(1, 200_000 // size)  # bounds the table of partial sums
            for low in range(0, len(found), step):
                at, words = zip(*found[low : low + step])
                self.rows[list(at)] = forward(words, self.pieces, self.chances, self.longest)
                self.lettered[list(at)] = True

    def best(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ('und', 0) without letters or languages."""
        tokens = (text or "").split()
        if not tokens or not self.languages:
            return "und", 0.0
        k = np.fromiter(map(self.at.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        if not self.lettered[k].any():
            return "und", 0.0
        sums = self.rows[k].sum(0)
        top = int(sums.argmax())
        return self.languages[top], 1 / sum(exp(max(-700.0, x - sums[top])) for x in sums)


_SCORERS: dict[str, Scorer] = {}


def identify(docs: DataFrame, known: dict[str, dict[str, float]]) -> DataFrame:
    """(doc_id, lang_pred, score) per row of ``docs`` (doc_id, text), from the whole text.

    Null texts and texts without a letter are 'und' with score 0; equal scores go
    to the language first in the alphabet. Other columns are ignored.
    """
    from uuid import uuid4

    shared = docs.sparkSession.sparkContext.broadcast(known)  # bounded by vocabulary x languages
    name = uuid4().hex

    def add(batches):
        scorer = worker_scorer(name, shared)
        for batch in batches:
            found = []
            for texts in slices(batch["text"]):  # new words of some texts at a time
                scorer.learn(set().union(*((t or "").split() for t in texts)))
                found += map(scorer.best, texts)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()), pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
            ], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(add, "doc_id long, lang_pred string, score double")


def worker_scorer(name: str, shared) -> Scorer:
    """The scorer of one model, kept by the Python worker between tasks."""
    if name not in _SCORERS:
        _SCORERS.clear()
        _SCORERS[name] = Scorer(shared.value)
    return _SCORERS[name]


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of learning."""
    docs = read_table(spark, root, "documents")
    known = fit(docs.where(~in_fold(0, 5)), tokenizer_path("piece_bpe_32k.model"))
    return identify(docs, known).select("doc_id", in_fold(0, 5).alias("held_out"), "lang_pred", "score")
