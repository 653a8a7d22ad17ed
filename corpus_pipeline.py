"""From raw documents to packed training sequences, one written table per stage.

    python -c "import corpus_pipeline as p; p.run(spark, 's3a://bucket/tables')"

Each stage takes (spark, docs, folder of the input tables) and works on all that
the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontaminate, line_dedup, packing, quality, simhash
from tributary.llm.tokens import tokenizer_path
from tributary.session import work_path
from tributary.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model finds unlikely to be good."""
    return quality.good_documents(docs, quality.fit(docs, read_table(spark, root, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that occurred before; n_chars follows the text."""
    out = line_dedup.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of smallest doc_id in every near-duplicate group."""
    return simhash.one_of_each_group(docs, words=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.without_contaminated(docs, read_table(spark, root, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document's token pieces in sequences of at most 2048 ids."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table below ``root``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-").lower())
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
