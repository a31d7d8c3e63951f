"""Clean a text corpus for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns it got; the last one returns them encoded.  Between stages the
documents are written as Parquet and read again, so a lost executor costs no
more than the stage at work.

Null and empty texts are judged by quality alone and end as no tokens.  Rows
that repeat both an id and its text all stay or all go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm import compression_quality, decontaminate, queries, repeated_passages, sentence_pieces, similar_documents
from plumage.sources.tables import read_table
from plumage.sources.workspace import new_folder


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return compression_quality.keep_good(docs, queries.quality_model(spark, tables_dir, docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its runs of five words.

    Documents without an id, which no group can name, stay.
    """
    groups = similar_documents.similar_groups(docs, size=5, percent=80)
    first = groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
    return docs.join(first.where("NOT first").select("doc_id"), "doc_id", "left_anti")


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds."""
    cut = repeated_passages.cut_repeats(docs, window=13)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def no_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.without_items(docs, read_table(spark, tables_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' piece ids, with their decoded text."""
    return sentence_pieces.encode_decode(docs, queries.piece_model(None)).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", no_repeated_passages),
    ("benchmark decontamination", no_benchmark_items),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
