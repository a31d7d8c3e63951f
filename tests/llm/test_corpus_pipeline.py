"""The whole pipeline on small tables.

All texts are made up for the tests.
"""

import random

import corpus_pipeline
from plumage.llm import queries

# Names that the stages use themselves.
CLASHING = ("component_id", "removed_ranges", "score", "ranges", "item_id", "row", "n")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in CLASHING)


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioubdfgklmnprst") for _ in range(rng.randint(3, 8))) for _ in range(count)]


def write_tables(spark, folder, docs, items, labels=()):
    rows = [(doc_id, text, None, None, len(text) if text is not None else None, *CLASHING) for doc_id, text in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    first, other, item, shared = " ".join(words(1, 120)), words(2, 120), " ".join(words(3, 40)), " ".join(words(1, 60)[20:50])
    docs = [
        (1, first), (2, first), (3, first + " end"), (4, " ".join(other[:60]) + " " + shared + " " + " ".join(other[60:])),
        (5, " ".join(words(5, 50)) + " " + item + " " + " ".join(words(6, 50))), (6, None), (7, ""), (8, "short  text"), (8, "short  text"), (None, " ".join(words(7, 30))),
    ]
    write_tables(spark, tmp_path, docs, [(1, item), (None, None)])
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = sorted(((r["doc_id"], r["decoded"]) for r in found), key=str)
    assert texts == sorted([(1, first), (4, " ".join(other)), (6, ""), (7, ""), (8, "short  text"), (8, "short  text"), (None, " ".join(words(7, 30)))], key=str)
    assert all(r["n_tokens"] == len(r["ids"]) for r in found)


def test_stages_keep_all_columns(spark, tmp_path):
    write_tables(spark, tmp_path, [(1, "one text"), (2, None)], [(1, "an item that no document holds")])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema == docs.schema
        assert sorted(kept.collect()) == sorted(docs.collect())


def test_no_documents(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rejected_documents_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.good_quality(spark, docs, tables).select("doc_id").collect()}
    assert kept == {r["doc_id"] for r in queries.document_quality(spark, tables).where("predicted = 1").collect()}
