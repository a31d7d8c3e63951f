"""The operators applied to a folder of Parquet tables.

``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url).  Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm import compression_quality, decontaminate, domain_scores, language_id, piece_lengths
from plumage.llm import repeated_passages, sentence_pieces, similar_documents, source_divergence, top_scores, url_filter, vector_search
from plumage.llm.batches import at_most_each
from plumage.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
# Labelled rows read to fit a classifier, for each class.
FITTED_ROWS = 3000
# Ids sent to every task, 16 bytes each; more are joined by a shuffle.
SENT_IDS = 4_000_000
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def fold(folds: int) -> Column:
    """A fixed fold for each document, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_model(tokenizer_dir: str | None) -> bytes:
    """The SentencePiece model in ``tokenizer_dir`` (by default the folder TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> compression_quality.QualityModel:
    """The quality classifier, fitted to labelled documents outside the held-out fold."""
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality").where(fold(3) != 1).where("quality IN (0, 1)")
    chosen = at_most_each(labels, "quality", FITTED_ROWS, "doc_id").select("doc_id", F.col("quality").alias("label"))
    return compression_quality.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), FITTED_ROWS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document as a probability and a class."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    scored = compression_quality.score(docs, quality_model(spark, tables_dir, docs))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "difference")


def domain_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document is like the well-rated ones than like the whole corpus."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    good = read_table(spark, tables_dir, "labels", "doc_id", "quality").where("quality = 1").select("doc_id").distinct().withColumn("is_target", F.lit(True))
    texts = docs.join(F.broadcast(good) if good.count() <= SENT_IDS else good, "doc_id", "left").select("doc_id", "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    models = domain_scores.fit(texts)
    return domain_scores.score_tokens(models.texts, models)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"), "vec_id % 20 = 0", 20)


def word_piece_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Greedy word-piece token counts of every document."""
    codec = sentence_pieces.PieceCodec(piece_model(tokenizer_dir))
    return piece_lengths.token_counts(read_table(spark, tables_dir, "documents", "doc_id", "text"), piece_lengths.vocabulary_from_pieces(codec.ids))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of 13 words that earlier ones hold are removed."""
    kept = repeated_passages.without_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Counts and digests of encoded documents, to compare two runs without keeping the ids."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the SentencePiece model and decoded again."""
    return piece_digests(sentence_pieces.encode_decode(read_table(spark, tables_dir, "documents", "doc_id", "text"), piece_model(tokenizer_dir)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    usable = docs.where(fold(5) != 0).where("lang IS NOT NULL").select("doc_id", "lang")
    chosen = at_most_each(usable, "lang", FITTED_ROWS // 2, "doc_id")
    model = language_id.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), FITTED_ROWS // 2)
    return language_id.predict(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    model = url_filter.fit(url_filter.labelled_urls(spark))
    return url_filter.judge(read_table(spark, tables_dir, "pages", "page_id", "url"), URL_RULES, model)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their word triples."""
    return similar_documents.similar_groups(read_table(spark, tables_dir, "documents", "doc_id", "text"), size=3, percent=90)


def highest_integer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest scores of every fiftieth vector, with components in steps of 1/256."""
    weights = F.transform("embedding", lambda x: F.floor(256 * F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x.cast("double"))))
    rows = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding").select(F.col("vec_id").alias("id"), weights.alias("weights"))
    return top_scores.highest_scores(rows, "id % 50 = 0", 5).withColumnRenamed("id", "vec_id")


def source_divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's wording differs from the other sources of its language, and in which terms."""
    return source_divergence.divergence(read_table(spark, tables_dir, "documents", "lang", "source", "text"))
