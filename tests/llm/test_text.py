"""Corpus jobs on small made-up texts, against plain Python."""

import random
import struct
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tributary.llm import decontaminate, language, line_dedup, main_text, packing, quality, simhash, token_files
from tributary.llm.components import connected_components
from tributary.llm.preferences import preference_pairs
from tributary.llm.tokens import StretchEncoder, tokenizer_path
from tributary.session import shared_root

DOCS = "doc_id long, text string, score string, extra int"
# Made up for the tests: white-space runs, zero bytes, marker strings, long words.
ODD = [None, "", " ", "  a  b", "a \n b\n\n  c ", "x\0y z", "<|endoftext|> a", "é" * 300, "it's 12,5 %", "\t tab", "Ünï  code 　 x"]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


def words(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


@pytest.mark.parametrize("name,keep", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_remembered_stretches_give_the_ids_of_the_whole_text(name, keep):
    e = StretchEncoder(tokenizer_path(name), keep)
    r = random.Random(1)
    plain = Tokenizer.from_file(tokenizer_path(name))
    marks = [t.content for t in plain.get_added_tokens_decoder().values()]
    texts = ODD + [f"a{m} b {m}c  {m}" for m in marks] + ["".join(r.choices(["a", "Bc", " ", " ", "\n", ",", "'s", "1", "é"], k=30)) for _ in range(500)]
    for text, ids in zip(texts, e.encode(texts)):
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == plain.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, tmp_path):
    docs = docs_of(spark, ODD + [words(50, k) for k in range(20)]).repartition(3)
    path = tokenizer_path("byte_bpe_50k.json")
    shards = token_files.write_token_files(docs, f"file://{tmp_path}/ids", path)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, shards).collect()}
    plain, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs.collect()):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    shard = token_files.Shard(shards[0]["path"])
    assert shard.ids(0)[-1] == 0
    assert token_files.write_token_files(docs.limit(0), f"file://{tmp_path}/none", path) == []
    assert token_files.read_token_files(spark, []).count() == 0


def test_packing_fills_sequences_without_gaps_or_overlaps(spark):
    r = random.Random(2)
    lengths = [7] * 300 + [r.randint(1, 100) for _ in range(300)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    placed = packing.pack(pieces, capacity=100).collect()
    assert sorted(p.doc_id for p in placed) == list(range(len(lengths)))
    ends = {}
    for p in sorted(placed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 100
    gaps = []  # sequential best-fit decreasing
    for n in sorted(lengths, reverse=True):
        fit = min((g for g in gaps if g >= n), default=None)
        if fit is not None:
            gaps.remove(fit)
        gaps.append((100 if fit is None else fit) - n)
    assert len(ends) == len(gaps)
    assert packing.pack(pieces.limit(0), capacity=100).count() == 0


def test_packing_keeps_columns_of_any_name(spark):
    pieces = spark.range(30).selectExpr("id as doc_id", "0 as piece", "id % 7 + 1 as length", "id as shift", "-id as at", "2 as salt", "3 as rank", "4 as offset")
    got = packing.pack(pieces, 10).collect()
    assert all((r.shift, r["at"], r.salt, r.rank) == (r.doc_id, -r.doc_id, 2, 3) for r in got)
    assert len(got) == 30 and len({(r.sequence_id, r.offset) for r in got}) == 30
    assert packing.pack(pieces.select("doc_id", "piece", "length").limit(0)).count() == 0


def test_fingerprint_groups_match_all_pairs(spark):
    r = random.Random(3)
    fps = {r.getrandbits(64) for _ in range(200)}
    for fp in list(fps)[:100]:
        fps.add(fp ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)))
        fps.add(fp ^ 1 ^ (1 << 40) ^ (1 << 50))
    signed = [simhash.signed(x) for x in fps]
    table = spark.createDataFrame([(x,) for x in signed], "fp long")
    for parts in (2, 3):
        got = {frozenset(p) for p in simhash.close_fingerprints(table, 2, parts).collect()}
        assert got == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}


def test_near_duplicates_of_odd_and_equal_texts(spark):
    texts = [None, "", "  ", "One two", "one TWO", words(200, 1), words(200, 1) + " end", words(200, 2)]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    assert [got[k] for k in range(5)] == [0, 0, 0, 3, 3]
    assert got[7] == 7
    assert simhash.near_duplicates(docs_of(spark, texts).limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [
        (1, words(99, 1), "a", 1), (2, words(99, 1), "b", 2), (2, words(99, 2), "c", 3), (2, words(99, 2), "c", 3),
        (None, words(99, 1), "d", 4), (None, words(99, 3), "e", 5), (None, words(99, 4), "f", 6),
    ]
    got = simhash.one_of_each_group(spark.createDataFrame(rows, DOCS))
    assert got.columns == ["doc_id", "text", "score", "extra"]
    assert sorted(r.extra for r in got.collect()) == [1, 3, 5, 6]


def test_filters_keep_rows_and_columns(spark):
    rows = [(1, words(20, 1), "a", 1), (1, words(20, 2), "b", 2), (None, words(20, 1), "c", 3), (None, words(20, 3), "d", 4), (2, None, "e", 5)]
    docs, items = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(9, words(12, 1))], "item_id long, text string")
    assert sorted(map(tuple, decontaminate.without_contaminated(docs, items).collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)
    assert sorted(map(tuple, quality.good_documents(docs, None).collect()), key=str) == sorted(rows, key=str)


def test_components_of_a_chain_a_star_and_loops(spark):
    chain = [(k, k + 1) for k in range(60)]
    star = [(100, k) for k in range(101, 160)]
    links = spark.createDataFrame(chain + star + [(300, 300), (100, 101)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {**{k: 0 for k in range(61)}, **{k: 100 for k in range(100, 160)}}


def test_contamination_matches_brute_force(spark):
    import hashlib
    import re

    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    items = [(1, words(15, 1)), (2, "Short, item é"), (10, words(15, 1)), (3, None), (4, "?!")]
    texts = ODD + [words(30, 5) + " " + words(15, 1).upper() + ". " + words(12, 1), "a short ITEM é, short item é", words(9, 1)]
    got = {r.doc_id: r for r in decontaminate.contamination(docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for k, text in enumerate(texts):
        mine, hit, named = split(text), set(), set()
        for item, t in items:
            w = split(t)
            n = min(10, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(mine) - n + 1):
                    if mine[j : j + n] == w[i : i + n]:
                        hit |= set(range(j, j + n))
                        named.add(str(item))
        sha = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert tuple(got[k]) == (k, len(mine), len(hit), len(named), sha, bool(hit))


def test_contamination_of_a_document_without_id(spark):
    docs = spark.createDataFrame([(None, words(12, 1)), (None, words(12, 2)), (1, words(12, 1))], "doc_id long, text string")
    got = decontaminate.contamination(docs, spark.createDataFrame([(7, words(12, 1))], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_hit, r.n_items, r.contaminated) for r in got) == [(0, 0, 0, False), (0, 12, 1, True), (1, 12, 1, True)]


def test_lines_keep_their_first_occurrence(spark):
    long = words(60, 1)
    near = long.replace(long.split()[30], "changed")
    texts = [f"intro\n{long}", f"{long.upper()}!\nshort line", f"{near}\n{words(60, 2)}", None, "", "short line"]
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs_of(spark, texts)).collect()}
    assert [got[k].text for k in (0, 1, 3, 4, 5)] == [texts[0], "short line", None, "", ""]
    assert got[1].n_removed == 1 and words(60, 2) in got[2].text
    assert got[0].extra == 1
    assert line_dedup.without_repeated_lines(docs_of(spark, texts).limit(0)).count() == 0


def test_columns_of_documents_may_have_any_name(spark):
    docs = docs_of(spark, ["a b c", "a b c"]).selectExpr("*", "1 as drops", "2 as at", "3 as text_hash", "4 as doc", "5 as n_removed")
    got = line_dedup.without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(*r[:2], *r[4:]) for r in got] == [(0, "a b c", 1, 2, 3, 4, 0), (1, "", 1, 2, 3, 4, 1)]


def test_words_of_every_text_are_counted(spark):
    counts = np.zeros(line_dedup.WORD_BUCKETS)
    texts = [f"{words(3, k)} {words(1, k % 5)}" for k in range(200)]
    for word in " ".join(texts).split():
        counts[zlib.crc32(word.encode()) % len(counts)] += 20
    docs = docs_of(spark, texts * 20)
    assert (line_dedup.word_levels(docs) == line_dedup.log_levels(counts).astype(np.uint8)).all()


def test_similar_lines_share_a_key():
    r = random.Random(6)
    levels = np.random.default_rng(6).integers(0, 99, line_dedup.WORD_BUCKETS).astype(np.uint8)
    for n, changed, least in [(4, 0, 1), (5, 1, 1), (10, 1, 1), (10, 2, 1), (20, 4, 1), (50, 1, 1), (50, 5, 0.99), (50, 10, 0.95), (300, 60, 0.95)]:
        lines = [words(n, k).encode().split() for k in range(300)]
        others = [line.copy() for line in lines]
        for line in others:
            for at in r.sample(range(n), changed):
                line[at] = words(1, r.random()).encode()
            if changed < n // 5 or n == 4:
                line.insert(r.randint(0, n), line[0])  # a word twice
        keys = [zip(*(k.to_pylist() for k in line_dedup.line_keys(x, levels, 0.8))) for x in (lines, others)]
        met = [any(x == y for x, y in zip(a, b)) or not set(p).isdisjoint(q) for (a, p), (b, q) in zip(*keys)]
        assert np.mean(met) >= least, (n, changed)


def test_lines_with_a_fifth_of_their_words_changed_are_repeats(spark):
    texts = []
    for n in (5, 10, 15, 20, 60):
        line = words(n, n).split()
        for changed in (0, n // 5, n // 5 + 1):  # the last has too many changes
            texts.append(" ".join([*words(changed, 1000 * n + changed).split(), *line[changed:]]))
    got = line_dedup.without_repeated_lines(docs_of(spark, texts)).orderBy("doc_id").collect()
    # The third is compared with the second too, from which it differs in all its changed words.
    assert [g.n_removed for g in got] == [0, 1, 0] * 5


def test_variants_of_one_line_form_one_group(spark):
    r, base = random.Random(7), words(80, 3).split()
    texts = []
    for k in range(60):  # up to three words changed, so most share a key with many others
        line = base.copy()
        for at in r.sample(range(80), k % 4):
            line[at] = words(1, 100 + k * 80 + at)
        texts.append(" ".join(line))
    got = line_dedup.without_repeated_lines(docs_of(spark, [*texts, words(80, 4)])).orderBy("doc_id").collect()
    kept = [g.doc_id for g in got if g.text]
    assert kept == [0, 60]


def test_lines_sharing_a_passage_are_told_apart_by_their_own_words(spark):
    r, passage = random.Random(8), words(6, 5)
    lines = [f"{passage} {words(14, 500 + k)}".split() for k in range(200)]
    for line in lines[:20]:  # similar ones among them
        near = line.copy()
        for at in r.sample(range(20), 4):
            near[at] = words(1, r.random())
        lines.append(near)
    letters = line_dedup.letter_per_word([[w.encode() for w in line] for line in lines])
    got = line_dedup.told_apart(spark.createDataFrame(list(enumerate(letters)), "hash long, line string"), 0.8).orderBy("hash").collect()

    def compared(x, y):
        return not set(x.words).isdisjoint(y.words) and sum(((a ^ b) % (1 << 64)).bit_count() for a, b in zip(x[2:], y[2:])) <= 8

    assert all(compared(got[k], got[200 + k]) for k in range(20))
    assert sum(compared(x, y) for x, y in combinations(got[:200], 2)) < 20  # of 19,900

    texts = [" ".join(line) for line in lines]
    kept = [g.doc_id for g in line_dedup.without_repeated_lines(docs_of(spark, texts)).where("text != ''").collect()]
    assert sorted(kept) == list(range(200))


def test_line_dedup_leaves_no_working_tables(spark):
    folder = Path(shared_root(spark)) / "tributary"
    before = set(folder.glob("*"))
    line_dedup.without_repeated_lines(docs_of(spark, [words(30, k % 3) for k in range(9)])).collect()
    assert {p.name.split("-")[0] for p in set(folder.glob("*")) - before} == {"components"}


def test_quality_and_language_on_held_out_rows(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = quality.document_quality(spark, root).join(labels, "doc_id").where("held_out")
    assert scored.selectExpr("avg(cast(predicted = quality as int))").first()[0] > 0.9
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    told = language.document_languages(spark, root).join(truth, "doc_id").where("held_out")
    assert told.selectExpr("avg(cast(lang = lang_pred as int))").first()[0] > 0.95
    odd = docs_of(spark, [None, "", "12 %", "a" * 5000])
    assert [r.score for r in quality.score(odd, None).collect()] == [0.5] * 4
    known = {"xx": {"▁a": 0.5, "a": 0.5}, "yy": {"b": 1.0}}
    assert [r.lang_pred for r in language.identify(odd, known).orderBy("doc_id").collect()] == ["und", "und", "und", "xx"]


def test_forward_sums_all_segmentations():
    pieces, chances = {"a": 1, "b": 2, "ab": 3}, np.array([[0.0], [0.2], [0.3], [0.5]])
    got = np.exp(language.forward(["abab"], pieces, chances, 2))[0, 0]
    assert got == pytest.approx((0.2 * 0.3 + 0.5) ** 2)


def test_expected_pieces_count_long_words_whole():
    pieces = {"a": 0.2, "b": 0.3, "ab": 0.5}
    got, both = language.expected_pieces("ab", pieces, 2), 0.5 / (0.5 + 0.2 * 0.3)
    assert got == pytest.approx({"ab": both, "a": 1 - both, "b": 1 - both})
    got = language.expected_pieces("x" * 300 + "ab" * 300, pieces, 2)
    assert got == pytest.approx({"x": 300, "ab": 300 * both, "a": 300 * (1 - both), "b": 300 * (1 - both)})


def test_main_text_by_markup_and_by_neighbour(spark):
    article = (
        "<html><head><title>t</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>A &amp; B</h1>"
        "<p>one\n  <b>two</b><p>three<script>x='</p>'</script><div class='comments'><p>no</p></div></article><footer>f"
    )
    plain = "<body><div>Site name</div><p>{}</p><div>All rights</div>"
    pages = [
        (1, "http://h/a/1", article), (2, "http://g/a/1", plain.format("first")), (3, "http://g/a/2?x", plain.format("second")),
        (4, "http://alone/1", plain.format("own")), (5, None, None), (6, "http://h/a/2", ""),
    ]
    rows = main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {
        1: "A & B\none two\nthree", 2: "first", 3: "second", 4: "Site name\nown\nAll rights", 5: "", 6: "",
    }


def test_articles_in_sidebars_go_and_telling_ids_stay():
    teaser = "<article><p>Teaser</p></article>"
    text = '<article><h2 id="share">Market share</h2><p id="related-work">Work</p><div id="share">Tweet</div></article>'
    for html in (
        f"<aside>{teaser}{teaser}</aside>{text}", f"{text}<aside><div>{teaser}</div></aside>", f"<aside>{teaser}</aside>{text}<aside>{teaser}</aside>",
        f"<nav>never closed{text}<footer><nav>x</nav></footer>", f"<form>{text}</form>",
    ):
        assert main_text.blocks(html)[0] == ["Market share", "Work"], html


def test_pages_cut_off_by_a_partition_border_still_meet_their_neighbour(spark):
    page = "<body><div>Site {0}</div><p>own {1}</p><div>All rights</div>"
    rows = [(k, f"http://h{k // 2}/{k % 2}", page.format(k // 2, k)) for k in range(40)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")
    got = main_text.main_text(pages).collect()
    assert sorted((r.page_id, r.text) for r in got if r.page_id > 1) == [(k, f"own {k}") for k in range(2, 40)]
    assert len(got) == 41 and main_text.main_text(pages.limit(0)).count() == 0


def test_only_pages_of_larger_hosts_look_beyond_their_partition(spark):
    made = spark.createDataFrame([(k, f"host{k}", k < 50) for k in range(60)], "page_id long, host string, alone boolean")
    pages = made.select("host").unionAll(made.where("page_id in (7, 55)").select("host"))
    assert [r.page_id for r in main_text.cut_off(made, pages).collect()] == [7]


def test_shared_lines_are_a_longest_common_subsequence():
    r = random.Random(4)
    for _ in range(300):
        a, b = (r.choices("abcd", k=r.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        got, rest = main_text.shared_lines(a, b), iter(b)
        assert len(got) == best[-1][-1] and all(a[k] in rest for k in sorted(got))


def test_preferences_render_the_shared_turns_once(spark):
    # Chat turns made up for the test.
    both = [(0, "system", "s"), (1, "user", "q")]
    rows = [(1, c, t, role, text) for c in (True, False) for t, role, text in both]
    rows += [(1, True, 2, "assistant", "good"), (1, False, 2, "assistant", "bad"), (1, False, 3, "user", "why"), (2, True, 0, "user", None)]
    turns = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string")
    got = {r.pair_id: r for r in preference_pairs(turns.unionAll(turns)).collect()}
    assert got[1].prompt == "<|system|>\ns<|end|>\n<|user|>\nq<|end|>\n" and got[1].prompt_turns == 2
    assert [tuple(s) for s in got[1].chosen] == [("<|assistant|>\ngood<|end|>\n", True)]
    assert [s.trained for s in got[1].rejected] == [True, False]
    assert got[2].prompt_turns == 0 and got[2].rejected == []
