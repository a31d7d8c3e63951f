"""Repeated passages, near-duplicate groups and benchmark finds against plain restatements.

All texts are made up for the tests.
"""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from plumage.llm import decontaminate, repeated_passages, similar_documents
from plumage.llm.components import components

SCHEMA = "doc_id long, text string, removed_ranges string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed=3, rows=120):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    shared = [" ".join(word() for _ in range(40)) for _ in range(4)]
    texts = [None, "", " \t\n", "one", "One", "two words", "x " * 3000, "a b " * 40]
    while len(texts) < rows:
        own = [word() for _ in range(rng.randint(1, 60))]
        if rng.random() < 0.6:
            copied = rng.choice(shared).split()
            for _ in range(rng.choice([0, 0, 1, 4])):
                copied[rng.randrange(40)] = word()
            own = copied if rng.random() < 0.5 else own[:10] + copied[rng.randint(0, 20) :] + own[10:]
        texts.append(rng.choice([" ", "\n", "  "]).join(own))
    rng.shuffle(texts)
    return [(i * 3 - 50, t, "extra") for i, t in enumerate(texts)]


def kept_by_hand(rows, window):
    first = {}
    words = {i: WORDS.findall(t or "") for i, t, _ in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    found = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < i:
                gone.update(range(k, k + window))
        found[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return found


@pytest.mark.parametrize("window", [2, 13])
def test_repeated_passages_match_a_plain_search(spark, window):
    rows = made_up_texts()
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == kept_by_hand(rows, window)


def test_runs_of_the_same_windows_in_another_order_differ():
    a, b, c = np.array([11, 2**63 + 5, 77], np.uint64)
    windows = np.array([a, b, a, b, a, c, a, b, a, b], np.uint64)
    one, turned, again = repeated_passages.run_digests(windows, np.array([0, 1, 6]), np.array([4, 4, 4]))
    assert one == again and one != turned


@pytest.mark.parametrize("order", [1, -1])
def test_passages_that_repeat_in_themselves(spark, order):
    rows = [(1, "a b c a b", ""), (5, "a b c a b c a", ""), (9, "b c a b c a b", "")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows[::order], 3), SCHEMA)
    found = repeated_passages.without_repeats(docs, 5).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == kept_by_hand(rows, 5)


def test_large_buckets_are_compared_in_turns(monkeypatch):
    rng = random.Random(1)
    blocks = []
    for _ in range(3):
        counts = np.array([rng.randint(1, 5) for _ in range(40)])
        words = " ".join(rng.choice("ab") for _ in range(counts.sum() + 3 * len(counts)))
        least = np.array([rng.randint(1, 9) for _ in counts])
        numbers = np.stack([counts, least, least + rng.randint(0, 1)]).astype(np.int64)
        blocks.append(tuple(zstandard.ZstdCompressor().compress(x) for x in (words.encode(), numbers.tobytes())))
    whole = repeated_passages.bucket_holders(blocks, 4)
    monkeypatch.setattr(repeated_passages, "MAX_SORTED", 50)
    assert all((a == b).all() for a, b in zip(whole, repeated_passages.bucket_holders(blocks, 4)))


def test_cut_keeps_columns_and_untouched_texts(spark):
    long = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"{long}\n x", "a"), (2, f"y  {long} z", None), (3, None, "c")], "doc_id long, text string, removed_ranges string")
    found = {r.doc_id: r for r in repeated_passages.cut_repeats(docs).collect()}
    assert found[1].text == f"{long}\n x" and found[2].text == "y z" and found[3].text is None
    assert found[3].removed_ranges == "c"


def groups_by_hand(rows, size, percent):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    sets = {}
    for i, text, _ in rows:
        words = WORDS.findall((text or "").translate(str.maketrans(upper, upper.lower())))
        n = min(size, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    part = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = {k: low if p == high else p for k, p in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_match_all_pairs(spark, size, percent):
    rows = made_up_texts(seed=size)
    found = similar_documents.similar_groups(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_hand(rows, size, percent)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 90), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {100: 90}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert repeated_passages.without_repeats(docs).count() == 0
    assert similar_documents.similar_groups(docs, 3, 90).count() == 0
    assert decontaminate.contaminated(docs, items).count() == 0


def test_retrieval_finds_every_item_above_the_threshold():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(80)]
    index = decontaminate.ItemIndex(list(range(50)), [" ".join(rng.choices(words, k=12)) for _ in range(50)])
    for threshold in (0.1, 0.4, 0.8):
        for _ in range(40):
            terms = np.array(sorted(rng.sample(range(len(index.postings)), 25)))
            total = np.zeros(50)
            for t in terms:
                for held in index.postings[t].values():
                    for item, score in held:
                        total[item] += score
            assert {i for i, _ in index.retrieve(terms, threshold)} == set(np.flatnonzero(total >= threshold))


def test_benchmark_items_are_found_whole_only(spark):
    question, answer = "Which river runs past the old mill near Arden?", "The Lower Wend runs there."
    filler = " ".join(f"plain{i % 37} talk{i % 11}" for i in range(300))
    docs = spark.createDataFrame([(1, f"{filler} {question}\n{answer} {filler}"), (2, f"{filler} {question}"), (3, filler), (4, None), (5, f"{answer.upper()}")], "doc_id long, text string")
    items = spark.createDataFrame([(7, f"{question} {answer}"), (8, None), (9, ""), (10, "Another question about mountains? Everest.")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()] == [(1, 7)]
    assert [(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items, index_items=2).collect()] == [(1, 7)]
    assert sorted(r.doc_id for r in decontaminate.without_items(docs, items).collect()) == [2, 3, 4, 5]


def test_benchmark_items_without_an_id_are_found(spark):
    texts = ["Which lamp burns longest at sea? The green one.", "Who mends the nets in winter? Old Marten does."]
    docs = spark.createDataFrame([(1, f"so {texts[0]} yes"), (2, f"so {texts[1]} yes"), (3, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (4, texts[1]), (None, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()}
    assert found == {(1, None), (2, None), (2, 4)}
    assert [r.doc_id for r in decontaminate.without_items(docs, items).collect()] == [3]


def test_scores_do_not_depend_on_the_number_of_indexes(spark):
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([8, 12, 90])))) for i in range(40)]
    docs = [(i, " ".join(w for w in text.split() if rng.random() < 0.93)) for i, text in items]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    one, several = (
        {(r.doc_id, r.item_id): (r.score, r.question_overlap, r.answer_overlap) for r in decontaminate.contaminated(docs, items, overlap=0.3, index_items=n).collect()}
        for n in (100, 9)
    )
    assert one.keys() == several.keys() and any(score < 0.95 for score, _, _ in one.values())
    assert all(several[k] == pytest.approx(v) for k, v in one.items())


def test_packing_passages_holds_little_of_a_slice_as_words():
    texts = [" ".join(f"w{(i * 7919 + j * j) % 100_003}" for j in range(4000)) for i in range(75)]
    batch = pa.record_batch({"doc_id": pa.array(range(150), pa.int64()), "text": texts * 2})
    tracemalloc.start()
    packed = list(repeated_passages.packed_super_kmers(iter([batch]), 13, 96))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 11 * batch.nbytes
    # Both copies stand in one slice but far apart; their passages travel once, with both ids.
    numbers = np.concatenate([np.frombuffer(zstandard.ZstdDecompressor().decompress(n), np.int64).reshape(3, -1) for n in packed[0].column("numbers").to_pylist()], 1)
    assert len(packed) == 1 and (numbers[2] - numbers[1] >= 75).all()
