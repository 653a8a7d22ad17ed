"""Prefix tries, source mixes and spelling variants against plain Python. All rows are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tributary.llm import mixing, spelling
from tributary.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, owner string"


def nodes_of(turns, ids=()):
    """The trie's rows by plain grouping of whole prefixes."""
    talks = {c: [] for c in [*ids, *(t[0] for t in turns)] if c is not None}
    for c, turn, role, text, *_ in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        if c is not None:
            talks[c].append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums, rows = {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = [sums[n] for n in children[node]]
        repeated = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        sums[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + repeated)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        rows.add((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
            *sums[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("block", [1, 3, 4])
def test_trie_equals_grouping_of_whole_prefixes(spark, block):
    r = random.Random(5)
    turns = [(c, t, r.choice(["user", "assistant", None]), r.choice(["a b", "c", None, ""]), 0, "x") for c in range(60) for t in range(r.randint(1, 7))]
    turns += [(c, t, "user", f"shared {t}", 0, "x") for c in range(100, 130) for t in range(8 + c % 3)]  # long common openings
    turns += [(c, t, "user", "copy", 0, "x") for c in range(8180, 8230) for t in range(9)]  # copies over several runs of ids
    turns += [(1, None, "user", "first", 0, "x"), (1, 0, "user", "same place", 0, "x"), (None, 0, "user", "lost", 0, "x")] + turns[:3]
    table = spark.createDataFrame(turns, TURNS).repartition(4)
    ids = spark.createDataFrame([(500,), (501,), (1,)], "conv_id long")
    got = [tuple(x) for x in prefix_trie(table, ids, block).collect()]
    assert len(got) == len(set(got)) and set(got) == nodes_of(turns, [500, 501])
    assert prefix_trie(table.limit(0), block=block).count() == 0


def test_quotas_go_to_the_highest_quotients(spark):
    r = random.Random(6)
    rows = [(g, p, r.choice([0, 1, 5, r.randint(1, 5000)]), 40 * g) for g in range(4) for p in range(1 + 9 * g)]
    table = spark.createDataFrame(rows, "g int, p int, votes long, seats int")
    got = {(x.g, x.p): x.quota for x in mixing.apportioned(table, "g", "p", "votes").collect()}
    for g in range(4):
        parties = [(p, v, s) for h, p, v, s in rows if h == g and v]
        quotients = sorted((-v / (2 * k - 1), k, p) for p, v, s in parties for k in range(1, s + 1))[: 40 * g if parties else 0]
        assert {p: got[g, p] for p, _, _ in parties} == {p: sum(q[2] == p for q in quotients) for p, _, _ in parties}


def test_mix_reaches_targets_within_limits(spark):
    r = random.Random(7)
    rows = [(i, " ".join(["w"] * r.randint(0, 80)), r.choice(["a", "a", "a", "b", None]), 1, 2) for i in range(900)]
    rows += [(None, "x y", "b", 1, 2), (None, None, "b", 1, 2), (5, "x y z", "c", 1, 2), (5, "x y z", "c", 1, 2), (6, "no weight", "d", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target int").repartition(5)
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), (None, 1.0), ("c", 9.0)], "source string, weight double")
    got = [tuple(x) for x in mixing.mix(docs, weights, share=1.2, most=2.0, shards=7).collect()]
    assert len(got) == len(rows) - 1
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for _, source, words, source_size, wanted, used in got:
        assert 0 <= used <= 2 * words
        size[source] += words
        taken[source] += used
        target[source] = wanted, source_size
    assert {s: t[1] for s, t in target.items()} == size
    assert sum(t[0] for t in target.values()) == pytest.approx(1.2 * sum(size.values()))
    assert target["b"][0] == 2 * size["b"] and target["c"][0] == 12 and target[None][0] == 2 * size[None]
    assert all(abs(taken[s] - t[0]) <= 2 for s, t in target.items())
    again = [tuple(x) for x in mixing.mix(docs.repartition(3), weights, share=1.2, most=2.0, shards=7).collect()]
    assert sorted(again, key=str) == sorted(got, key=str)
    assert mixing.mix(docs.limit(0), weights).count() == 0
    with pytest.raises(ValueError):
        mixing.targets(docs, share=2.0, most=1.0)


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and len(b) - len(a) < 2 and (a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :])


@pytest.mark.parametrize("tile", [spelling.TILE, 40])
def test_variants_equal_all_pairs_of_words(spark, tile, monkeypatch):
    r = random.Random(8)
    words = {"".join(r.choices("abé", k=r.randint(1, 7))): r.choice([1, 2, 15, 200, 3000]) for _ in range(400)} | {"": 4, "😀ab": 3, "ab": 50}
    words |= {"x" * 30_000: 1, "x" * 30_001: 20, "x" * 30_000 + "y": 20}
    monkeypatch.setattr(spelling.tiles, "__defaults__", (tile,))
    rows = [(w, n, 0) for w, n in words.items()] + [(None, 3, 0), ("nocount", None, 0)]
    table = spark.createDataFrame(rows, "word string, n int, near int").repartition(4)
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f is not None and words[f] >= 10 * words[w] else None for w, f in form.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    got = {tuple(x) for x in spelling.spelling_variants(table).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_letter_runs_are_maximal(spark):
    text = "Abcdefg, abcdef; xÀÉabcdefß0abcdefgh Ωabcdefg × İabcdefg"
    got = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(spelling.letter_runs("text", 7)).collect()
    assert [x[0] for x in got] == [["abcdefg", "xÀÉabcdefß", "abcdefgh", "abcdefg", "abcdefg"], None, []]
