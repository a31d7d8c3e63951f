"""How the wording of each source differs from the other sources of its language.

Every source of a language gives each common term a smoothed share of its
words, in billionths.  Two sources differ by the sum over the terms of
``(p - q)² / (p + q)``, rounded down for each term; a source's most
characteristic terms are those that it uses more than its language does, by the
same measure.

Terms are runs of letters and non-ASCII characters, with A-Z lower-cased.  Only
their 64-bit digests are counted and joined; a task sends each text on once.  For
the digests of common terms, the first and the last text in order are compared.
If they differ, two terms share a digest: such terms get other digests, and all
is counted again.  Texts are joined back only for the terms reported.

Null text, language and source count as empty.  Every source that occurs is
compared, even one without terms.  Each row is a document, repeated or not.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.batches import record_batch, text_slices
from plumage.llm.count_tables import written
from plumage.llm.word_digests import digests

# A-Z to a-z, all other ASCII characters but letters to spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
# Terms counted before they are sent on, and terms whose texts a task remembers to have sent.
MAX_COUNTED = 500_000
MAX_NAMED = 1_000_000
BILLION = 1_000_000_000


def terms(text: str | None) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split() if text else []


def term_digests(texts: list[bytes], bits: int, shared: list[np.ndarray]) -> np.ndarray:
    """Digests of ``bits`` bits; those listed in ``shared``, one array for each attempt, are replaced by longer ones."""
    found = digests(texts)
    kept = (found & np.uint64(2**bits - 1)).view(np.int64)
    for attempt, taken in enumerate(shared, 1):
        at = np.flatnonzero(np.isin(kept, taken))
        kept[at] = digests([b"%d %s" % (attempt, texts[i]) for i in at.tolist()]).view(np.int64)
    return kept


def term_counts(docs: DataFrame, digest_bits: int, shared: list[np.ndarray]) -> DataFrame:
    """``lang``, ``source``, ``digest``, ``n`` (how often) and ``docs`` (in how many), summed within tasks only.

    ``term`` is the text where a task sends it for the first time, else null.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        named: set[bytes] = set()

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, in_docs) in found.items():
                texts = list(n)
                new = pa.array([None if t in named else t for t in texts], pa.binary()).cast(pa.string())
                named.update(texts)
                yield record_batch("lang source digest term n docs", [lang] * len(n), [source] * len(n), term_digests(texts, digest_bits, shared), new, pa.array(n.values(), pa.int64()), pa.array([in_docs[t] for t in texts], pa.int64()))
                if len(named) > MAX_NAMED:
                    named.clear()
            found.clear()

        for part in text_slices(batches):
            for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text"))):
                words = terms(text)
                if words:
                    n, in_docs = found[lang, source]
                    n.update(words)
                    in_docs.update(set(words))
            if sum(len(n) for n, _ in found.values()) > MAX_COUNTED:
                yield from flush()
        yield from flush()

    return docs.mapInArrow(count, "lang string, source string, digest long, term string, n long, docs long")


def common_terms(docs: DataFrame, least_docs: int, digest_bits: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the terms found in ``least_docs`` documents of a language, and the terms' texts by digest.

    The counts have ``lang``, ``source``, ``digest``, ``n`` and ``all_n`` (in the
    whole language).
    """
    shared: list[np.ndarray] = []
    while True:
        partial = written(term_counts(docs, digest_bits, shared), "term-counts")
        counts = partial.groupBy("lang", "source", "digest").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        counts = written(counts, "source-terms")
        common = counts.groupBy("lang", "digest").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs")
        names = partial.where("term IS NOT NULL").select("digest", "term").join(common.select("digest").distinct(), "digest", "left_semi")
        names = written(names.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term-texts")
        # Of a billion terms, hardly one shares its 64-bit digest with another.
        taken = names.where("term <> last").select("digest").toArrow().column("digest").to_numpy()
        if not len(taken):
            return written(counts.join(common, ["lang", "digest"]).drop("docs"), "common-terms"), names.drop("last")
        shared.append(taken)


def share(n: Column | str, total: str = "total", size: str = "size") -> Column:
    """A term's smoothed share in billionths, from 1; exact for counts of any size."""
    count = F.coalesce(F.col(n) if isinstance(n, str) else n, F.lit(0)).cast("decimal(19,0)") + 2
    scaled = (F.lit(BILLION).cast("decimal(10,0)") * count.cast("decimal(20,0)")).alias("scaled")
    whole = F.call_function("div", scaled, (F.col(total) + 2 * F.col(size)).cast("decimal(20,0)"))
    return whole + 1


def apart(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def divergence(docs: DataFrame, least_docs: int = 10, most_terms: int = 10, digest_bits: int = 64) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks the other sources of the language by how much they
    differ, part ``term`` the source's ``most_terms`` most characteristic terms.
    ``digest_bits`` sets the size of the terms' first digests; it changes no result.
    """
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text"))
    counts, names = common_terms(docs.select(lang, source, text), least_docs, digest_bits)
    sizes = counts.select("lang", "digest", "all_n").distinct().groupBy("lang").agg(F.count("*").alias("size"), F.sum("all_n").alias("lang_total"))
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own"))
    groups = docs.select(lang, source).distinct().join(sums, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
    groups = written(groups.withColumn("absent", F.when(F.col("size") > 0, share(F.lit(0)))), "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share("n"))

    top = Window.partitionBy("lang", "source")
    typical = shares.withColumn("q", share("all_n", "lang_total")).where("p > q").select("lang", "source", "digest", apart("p", "q").alias("value"))
    # Terms as good as the last one wanted stay until their texts settle the order.
    typical = typical.withColumn("place", F.rank().over(top.orderBy(F.desc("value")))).where(F.col("place") <= most_terms)
    typical = typical.join(names, "digest").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    # Of two sources' terms most are in one of them only, or in neither: those are summed by equal shares.
    # Terms in both are joined, and replace what the sums hold for them.
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("q"), F.col("own").alias("q_own"))
    neither = groups.join(others, "lang").where("source <> item").select("lang", "source", "item", F.coalesce((F.col("size") - F.col("own") - F.col("q_own")) * apart("absent", "q"), F.lit(0)).alias("value"))
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    alone = alike.join(others, "lang").where("source <> item").select("lang", "source", "item", (F.col("terms") * apart("p", "q")).alias("value"))
    one = shares.select("lang", "digest", "source", "p", "absent")
    two = shares.select("lang", "digest", F.col("source").alias("item"), F.col("p").alias("q"), F.col("absent").alias("q_absent"))
    in_both = apart("p", "q") - apart("p", "q_absent") - apart("absent", "q") + apart("absent", "q_absent")
    both = one.join(two, ["lang", "digest"]).where("source < item").select("lang", "source", "item", in_both.alias("value"))
    both = both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    mutual = alone.union(both)
    parts = neither.union(mutual).union(mutual.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.union(typical).withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= most_terms))
