"""The chain of corpus jobs on real and empty tables, and line dedup against all pairs."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import data_dir
from tributary.llm import decontaminate, language, line_dedup, quality
from tributary.llm.preferences import preference_pairs
from tributary.llm.tokens import tokenizer_path

TABLES = ("documents", "labels", "benchmark")


def test_pipeline_drops_copies_and_leaks_and_packs_the_rest(spark, tmp_path):
    docs, labels, items = (spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in TABLES)
    good = labels.where("quality = 1").join(docs, "doc_id").agg(F.max(F.struct(F.length("text"), "doc_id"))).first()[0]["doc_id"]
    passage = items.where("size(split(text, ' ')) >= 10").orderBy("item_id").first()["text"]
    source = docs.where(F.col("doc_id") == good)
    planted = source.withColumn("doc_id", F.lit(900001).cast("long")).unionAll(  # a copy, and one that holds a benchmark passage
        source.withColumn("doc_id", F.lit(900002).cast("long")).withColumn("text", F.concat(F.reverse(F.split("text", " ")).cast("string"), F.lit("\n" + passage)))
    )
    docs.unionAll(planted.select(docs.columns)).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "sequence_id", "offset", "length").collect()
    kept = {p.doc_id for p in pieces}
    assert good in kept and not kept & {900001, 900002}
    assert len(kept) > docs.count() / 2
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs, labels, items = (spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").limit(0) for t in TABLES)
    for name, table in zip(TABLES, (docs, labels, items)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert quality.document_quality(spark, str(tmp_path)).count() == 0
    assert decontaminate.contaminated_documents(spark, str(tmp_path)).count() == 0
    known = language.fit(docs, tokenizer_path("piece_bpe_32k.model"))
    assert language.identify(docs, known).count() == 0
    some = spark.createDataFrame([(1, "words but no language to learn")], "doc_id long, text string")
    assert [(r.lang_pred, r.score) for r in language.identify(some, known).collect()] == [("und", 0.0)]
    turns = spark.createDataFrame([], "pair_id long, chosen boolean, turn long, role string, text string")
    assert preference_pairs(turns).count() == 0


def words_apart(a, b):
    """Edit distance in words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_line_dedup_equals_all_pairs(spark):
    r = random.Random(11)
    vocabulary = ["".join(r.choices("abcdefghij", k=5)) for _ in range(60)]
    seeds = [r.choices(vocabulary, k=r.randint(1, 18)) for _ in range(25)]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(r.randint(0, 6)):
            line = r.choice(seeds).copy()
            for _ in range(r.randint(0, 4)):  # made-up edits: a word replaced, removed or added
                at = r.randrange(len(line) + 1)
                line[at : at + r.randint(0, 1)] = r.choices(vocabulary, k=r.randint(0, 1))
            lines.append(r.choice(["{}", "{}!", " {} "]).format(" ".join(line)))
        texts.append("\n".join(lines))
    places = [(d, k, line.replace("!", " ").split()) for d, text in enumerate(texts) for k, line in enumerate(text.split("\n"))]
    places = [p for p in places if p[2]]
    group = list(range(len(places)))
    for i, (_, _, a) in enumerate(places):
        for j, (_, _, b) in enumerate(places[:i]):
            if group[i] != group[j] and words_apart(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    dropped = {p[:2] for i, p in enumerate(places) if group[i] != i}
    want = ["\n".join(line for k, line in enumerate(text.split("\n")) if (d, k) not in dropped) for d, text in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = line_dedup.without_repeated_lines(docs).orderBy("doc_id").collect()
    assert len(dropped) > 50 and [g.text for g in got] == want
