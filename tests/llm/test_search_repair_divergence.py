"""Exact search, conversation repair and source divergence against brute force.  All rows are made up for the tests."""

from collections import Counter, defaultdict
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumage.llm import conversation_repair, source_divergence, top_scores


def ranked(rows, asked, most):
    """For each asked row, the best others by inner product, ties to the smaller id."""
    found = []
    for number, query in {(n, tuple(w)) for n, w in asked}:
        scores = [(-sum(a * b for a, b in zip(query, w)), n) for n, w in rows if n != number]
        found += [(number, i + 1, n, -s) for i, (s, n) in enumerate(sorted(scores)[:most])]
    return sorted(found)


def test_top_scores_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 9, rng.integers(0, 7)).tolist()) for i in range(150)]
    rows += [(500 + i, [5, 5, 5]) for i in range(40)]  # ties
    rows += [(10, [1, 2, 3]), (10, [1, 2, 3]), (900, [2**40, -(2**40)]), (901, [])]
    odd = [(None, [1]), (902, None), (903, [1, None])]
    table = spark.createDataFrame([(n, w, "x") for n, w in rows + odd], "id long, weights array<long>, score string")
    got = top_scores.highest_scores(table, "id % 10 = 0", 5, shard_rows=60)
    want = ranked(rows, [r for r in rows if r[0] % 10 == 0], 5)
    held = [(q, r, i, max(-(2**63), min(2**63 - 1, s))) for q, r, i, s in want]
    assert sorted(map(tuple, got.collect())) == held
    assert top_scores.highest_scores(table.limit(0), "id % 10 = 0", 5).count() == 0
    assert top_scores.highest_scores(table.where("id = 901"), "true", 5).count() == 0


def test_dropped_terms_and_rows_lose_nothing(monkeypatch):
    monkeypatch.setattr(top_scores, "RANGE", 64)
    rng = np.random.default_rng(6)
    weights = rng.normal(size=(2000, 40)) * np.linspace(1, 30, 40)
    weights[rng.random(weights.shape) < 0.5] = 0
    rows = [(i, w.astype(np.int64)) for i, w in enumerate(weights)]
    shard = top_scores.Shard(np.arange(2000), [w for _, w in rows])
    for number in range(0, 2000, 100):
        found, scores = shard.best(number, rows[number][1], 5)
        want = ranked([(n, w.tolist()) for n, w in rows], [(number, rows[number][1].tolist())], 5)
        assert [(n, int(s)) for n, s in zip(found, scores)] == [(n, s) for _, _, n, s in want]


def audits(symbols):
    """Every way to treat the turns, with its cost, as far as it leaves a sound conversation."""
    choices = [["D"] if s[-1] in "bd" else ["D", "K", "R"] for s in symbols]
    for edits in product(*choices):
        for inserted in product(range(3), repeat=len(symbols) + 1):
            if sum(inserted) > 3:
                continue
            spelled, roles, cost = "", "", 5 * sum(inserted)
            for edit, before, symbol in zip([*edits, ""], inserted, [*symbols, " -"]):
                for _ in range(before):
                    spelled, roles = spelled + "I", roles + ("a" if roles[-1:] == "u" else "u")
                spelled += edit
                if edit in ("K", "R"):
                    roles += symbol[:-1] if edit == "K" else "a" if roles[-1:] == "u" else "u"
                    cost += 5 * (symbol[-1] == "t") + (edit == "R")
                cost += 2 * (edit == "D")
            rest = roles.removeprefix("s")
            if rest == "ua" * (len(rest) // 2) and (rest or not roles):
                yield cost, spelled


@pytest.mark.parametrize("seed", range(60))
def test_edits_are_the_cheapest_and_first(seed):
    rng = np.random.default_rng(seed)
    symbols = [str(rng.choice(["s", "u", "a", "x"], p=[0.2, 0.35, 0.35, 0.1]) + rng.choice(["-", "t", "b", "d"], p=[0.6, 0.2, 0.1, 0.1])) for _ in range(rng.integers(0, 6))]
    runs = [(s, len(list(same))) for s, same in groupby(symbols)]
    assert conversation_repair.cheapest_edits(runs) == min(audits(symbols))[1]


def test_long_runs_cost_what_single_turns_do():
    whole = conversation_repair.cheapest_edits([("u-", 1001), ("at", 6), ("a-", 700)])
    single = conversation_repair.cheapest_edits([("u-", 1)] * 1001 + [("at", 1)] * 6 + [("a-", 1)] * 700)
    assert whole == single and len(whole) == 1707


def test_repaired_conversations(spark):
    rows = [
        (1, 3, "assistant", "Yes."), (1, 0, "system", "Be kind."), (1, 1, "user", "Is it so?"), (1, 6, "assistant", "Yes."), (1, 2, "user", " "),
        (2, 1, "user", "Cut off"), (2, 2, "assistant", "What?"),
        (3, None, None, None), (None, 1, "user", "Hello?"), (None, 1, "user", "Hello?"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, edit string")
    reports = {r["conv_id"]: r for r in conversation_repair.repair_reports(table).collect()}
    assert set(reports) == {1, 2, 3, None}
    one = reports[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"], one["cost"], one["audit"]) == (2, 1, 1, 0, 2, 4, "KKDKD")
    assert reports[2]["audit"] == "DD" and reports[2]["cost"] == 4
    assert reports[3]["audit"] == "D" and reports[3]["gaps"] == 0
    assert reports[None]["audit"] == "DD"
    kept = conversation_repair.repaired_turns(table).where("edit <> 'D' AND conv_id = 1").orderBy("turn").collect()
    assert [(r["turn"], r["role"]) for r in kept] == [(0, "system"), (1, "user"), (3, "assistant")]
    line = "\n".join(f"{r['role']}:{r['text']}" for r in kept)
    assert one["repaired_sha256"] == spark.range(1).select(F.sha2(F.lit(line), 256)).first()[0]
    assert conversation_repair.repair_reports(table.limit(0)).count() == 0


def plain_divergence(rows, least, most):
    """The report by plain counting, term by term."""
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        letters = "".join(c.lower() if c.isascii() and c.isalpha() else c if not c.isascii() else " " for c in text)
        words = [w for w in letters.split(" ") if w]
        groups.add((lang, source))
        counts[lang, source].update(words)
        in_docs[lang].update(set(words))
    found = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        sources = sorted(s for g, s in groups if g == lang)
        of = {s: counts[lang, s] for s in sources}
        whole = sum(of.values(), Counter())

        def shares(counted):
            size = sum(counted[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counted[t] + 2) // size for t in kept}

        p, q = {s: shares(of[s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in sources if o != s]
            typical = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if of[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(typical, key=lambda x: (x[0], x[1].encode()))[:most])):
                found += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(found)


@pytest.mark.parametrize("digest_bits", [4, 64])
def test_divergence_equals_plain_counts(spark, digest_bits):
    rng = np.random.default_rng(3)
    words = ["Ab", "ab", "é", "É", "x1y", "zu", "日本", "don't", "of", "The", "a b", "qu", "wé", "low-er"]
    langs, sources = ["en", "de", None, ""], ["a", "b", "c", None, "d"]
    rows = [(langs[rng.integers(4)], sources[rng.integers(5)], " ".join(rng.choice(words, rng.integers(0, 12)))) for _ in range(160)]
    rows += [("en", "empty", None), ("fr", "alone", "one two"), ("fr", "other", "")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, digest string")
    got = source_divergence.divergence(table, least_docs=5, most_terms=4, digest_bits=digest_bits)
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 5, 4)


def test_divergence_of_nothing(spark):
    table = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.divergence(table).count() == 0
