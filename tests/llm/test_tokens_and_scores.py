"""Tokenizers against their libraries, classifiers on held-out rows, search against all pairs.

All texts and addresses are made up for the tests.
"""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from plumage.llm import compression_quality, domain_scores, language_id, piece_lengths, queries, sentence_pieces, url_filter, vector_search

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def odd_texts(count):
    rng = random.Random(1)
    letters = " \n\t▁aaabeth.,!éß你好😀\x00ing<s></s>0x0A>0123"
    return ["", " ", "  a", "a  ", "the " * 500] + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(count)]


def test_pieces_equal_the_library(spark, library):
    texts = odd_texts(1500)
    docs = spark.createDataFrame(list(enumerate(texts)) + [(-1, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in sentence_pieces.encode_decode(docs, queries.piece_model(None)).collect()}
    assert found[-1].ids == [] and found[-1].decoded == ""
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode(text)
        assert found[i].decoded == library.decode(found[i].ids)


def test_pieces_of_a_part_of_a_batch_equal_the_library(library):
    codec, texts = sentence_pieces.PieceCodec(queries.piece_model(None)), odd_texts(300) + ["schöß ich", "é"] * 50
    part = pa.array(texts).slice(40, 350)
    ids, offsets = codec.encode_texts(part)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == library.encode(part.to_pylist())
    assert codec.decode_lists(ids, offsets).to_pylist() == library.decode(library.encode(part.to_pylist()))


def test_decoding_of_any_ids_equals_the_library(library):
    codec, rng = sentence_pieces.PieceCodec(queries.piece_model(None)), random.Random(2)
    for _ in range(2000):
        ids = [rng.choice([0, 1, 2, 35, rng.randint(3, 258), rng.randint(259, 31999)]) for _ in range(rng.randint(0, 7))]
        assert codec.decode(ids) == library.decode(ids)


def test_piece_lengths_equal_the_library(spark, library):
    vocabulary = piece_lengths.vocabulary_from_pieces(sentence_pieces.PieceCodec(queries.piece_model(None)).ids)
    model = models.WordPiece(vocab={p: i for i, p in enumerate(["[UNK]", *vocabulary])}, unk_token="[UNK]", max_input_chars_per_word=10**6)
    tokenizer = Tokenizer(model)
    texts = odd_texts(400)
    docs = spark.createDataFrame(list(enumerate(texts)) + [(-1, None)], "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in piece_lengths.token_counts(docs, vocabulary).collect()}
    assert found == {-1: 0} | {i: sum(len(tokenizer.encode(w).ids) for w in piece_lengths.WORDS.findall(t)) for i, t in enumerate(texts)}


def test_quality_on_held_out_documents(spark, tables):
    found = queries.document_quality(spark, tables).where("held_out")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    row = found.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).first()
    assert row.right > 0.93


def test_quality_without_labels(spark):
    model = compression_quality.fit(spark.createDataFrame([("a", 1)], "text string, label int"))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "text")], "doc_id long, text string")
    assert all(0.5 <= r.score <= 1 for r in compression_quality.score(docs, model).collect())


def test_language_on_held_out_documents(spark, tables):
    found = queries.document_languages(spark, tables).where("held_out").withColumnRenamed("score", "p")
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("lang IS NOT NULL")
    assert found.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark):
    model = language_id.fit(spark.createDataFrame([("hello there", "en"), ("guten tag", "de")] * 5, "text string, lang string"))
    docs = spark.createDataFrame([(1, None), (2, "12 ½ !"), (3, "guten tag")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.predict(docs, model).collect()} == {1: "und", 2: "und", 3: "de"}


def domain_scores_by_hand(rows, word_share):
    words = {i: domain_scores.WORDS.findall((text or "").lower()) for i, text, _ in rows}
    counts = Counter(w for found in words.values() for w in found)

    def tokens(word):
        spelled = word.encode()
        return [word] if counts[word] >= word_share * counts.total() else [spelled[k : k + 2] for k in range(0, len(spelled), 2)]

    texts = {i: [t for w in found for t in tokens(w)] for i, found in words.items()}
    known = {t for found in texts.values() for t in found}
    losses = {i: [] for i in texts}
    for chosen in ([i for i, _, is_target in rows if is_target], list(texts)):
        own = Counter(t for i in chosen for t in texts[i])
        pairs = Counter(p for i in chosen for p in zip(texts[i], texts[i][1:]))
        share = {t: (own[t] + 1) / (own.total() + len(known) + 1) for t in known}
        for i, found in texts.items():
            shares = [share[t] for t in found[:1]]
            shares += [0.7 * pairs[v, t] / max(1, own[v]) + 0.3 * share[t] for v, t in zip(found, found[1:])]
            losses[i].append(-sum(map(math.log, shares)) / max(1, len(found)))
    return {i: (len(texts[i]), *losses[i]) for i in texts}


@pytest.mark.parametrize("word_share,pair_share", [(1e-5, 1e-6), (0.01, 0.02), (0.01, 1.0), (0.05, 0.01)])
def test_domain_scores_match_plain_counts(spark, word_share, pair_share):
    rng = random.Random(4)
    words = {True: ["sea", "ship", "wave", "tide"], False: ["tax", "form", "law", "ship"]}
    rows = [(i, " ".join([*rng.choices(words[i % 2 == 1], k=30), f"räre{i % 9}", "Sea \x00"]), i % 2 == 1) for i in range(60)]
    rows += [(97, "", True), (98, "sea", None), (99, None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    found = {r.doc_id: r for r in domain_scores.score(docs, domain_scores.fit(docs, word_share, pair_share)).collect()}
    for i, (n, target, background) in domain_scores_by_hand(rows, word_share).items():
        assert found[i].n_tokens == n
        assert (found[i].target_loss, found[i].background_loss) == pytest.approx((target, background), abs=1e-5)
    assert found[99].score == 0 and max(found[i].score for i in range(1, 60, 2)) < min(found[i].score for i in range(0, 60, 2))


def test_domain_scores_tell_rare_words_apart(spark):
    rows = [(i, "common words " * 500, False) for i in range(200)] + [(900, "narwhal", True), (901, "invoice", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    new = spark.createDataFrame([(1, "narwhal"), (2, "invoice"), (3, "unheard")], "doc_id long, text string")
    found = {r.doc_id: r for r in domain_scores.score(new, domain_scores.fit(docs)).collect()}
    assert found[1].n_tokens == 4 and found[1].score < found[2].score
    assert found[1].target_loss < found[3].target_loss


def test_domain_scores_of_new_and_of_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, is_target boolean")
    models = domain_scores.fit(nothing)
    assert domain_scores.score(nothing, models).count() == 0
    docs = spark.createDataFrame([(1, "never seen words"), (1, "never seen words")], "doc_id long, text string")
    assert [(r.doc_id, r.n_tokens, r.score) for r in domain_scores.score(docs, models).collect()] == [(1, 8, 0.0)] * 2


def test_nearest_vectors_recall_and_order(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 24)) * rng.uniform(0.5, 2, size=(600, 1))
    points[10:40] = points[10]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(700, None), (720, [0.0] * 24), (740, [float("nan")] * 24), (760, [1.0])]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", 5, block_rows=250).collect()
    assert len(found) == 30 * 5
    hits = 0
    for query in range(0, 600, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        scores = points @ points[query]
        best = sorted((i for i in range(600) if i != query), key=lambda i: (-round(scores[i], 9), i))[:5]
        hits += len({r.vec_id for r in own} & set(best))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
    assert hits >= 0.9 * 150


def test_url_rules_and_learned_verdicts(spark):
    urls = [
        ("https://A.Example.ORG/en/12?x", "a.example.org", "/en/12", "example.org/en/1", "block"),
        ("http://x.org/en/1", "x.org", "/en/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://shop.com/de/a://b", "shop.com", "/de/a://b", "com/de/", "block"),
        ("https://free-casino-bets.net/win", "free-casino-bets.net", "/win", None, "block"),
        ("https://www.weather-station.net/en/5", "www.weather-station.net", "/en/5", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge(pages, queries.URL_RULES, url_filter.fit(url_filter.labelled_urls(spark)))
    assert [tuple(r)[1:] for r in found.orderBy("page_id").collect()] == [u[1:] for u in urls]


def test_learned_verdicts_on_hosts_outside_the_examples(spark, tables):
    def names(urls):
        host = url_filter.host_and_path(F.col("url"))[0]
        return {r[0] for r in urls.select(F.regexp_extract(host, r"([^.]+)\.example(?:[.]|$)", 1)).distinct().collect()} - {""}

    examples, pages = url_filter.labelled_urls(spark), spark.read.parquet(f"{tables}/pages.parquet")
    assert not names(examples) & names(pages)
    found = url_filter.judge(pages, [], url_filter.fit(examples)).select("verdict", F.regexp_like("host", F.lit("casino|pills|bets")).alias("unwanted"))
    right = found.groupBy("unwanted").agg(F.avg((F.col("unwanted") == (F.col("verdict") == "block")).cast("int"))).collect()
    assert len(right) == 2 and all(share > 0.85 for _, share in right)
