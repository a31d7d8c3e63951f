"""URL filter: prefix rules first, else a logistic regression on character n-grams.

A URL's host is what follows its first ``://`` up to ``/``, ``?``, ``#`` or the
end, with A-Z lower-cased; its path is what then follows up to ``?``, ``#`` or
the end.  Null URLs and those without ``://`` have an empty host and path.

A rule names a host and the start of a path.  It fits that host and all its
subdomains; of several that fit, the longest decides.  URLs without a rule are
judged by a regression on hashed character n-grams, which learns from a small
table of labelled URLs.  All of it runs as SQL expressions and JVM models.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAMS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """``host`` and ``path`` that the rule covers, and ``allow`` or ``block``."""

    host: str
    path: str
    verdict: str


# Invented examples of unwanted and of ordinary addresses.
UNWANTED = """
casino-royal.example/play slots-casino.example/en/bonus best-casinos.example/games live-casino-online.example/
bets-now.example/odds freebets.example/en/win sport-bets.example/ betting-tips.example/free my-bet.example/live
cheap-meds.example/buy pills-online.example/en/order diet-pills.example/ buy-pills.example/shop cheap-watches.example/
ads-server.example/click trackads.example/pixel ad-track.example/banner banner-ads.example/en/t tracking.example/ads
win-money.example/now win-prizes.example/claim free-money.example/ free-prizes.example/en/win jackpot-wins.example/
www.casino-bonus.example/en/12.html blog.free-casino.example/fr/77 www.ads-online.example/de/5
m.adult-chat.example/en/310 www.adult-videos.example/fr/9 blog.winning-bets.example/es/4
poker-free.example/chips payday-loans.example/fast cheap-loans.example/apply xxx-videos.example/ adult-dating.example/
"""
ORDINARY = """
weather.example/en/today thetimes.example/en/1204 nation.example/fr/8841 theorem.example/en/31 stationers.example/es/77
www.library.example/en/5521 blog.gardening.example/en/2207 m.thereader.example/es/941 museum.example/fr/12/ other.example/
history.example/en/9021.html blog.motion.example/de/611 www.thingstodo.example/en/8 northern.example/fr/3310 rest.example/
www.authors.example/es/6604/ m.nations.example/en/4873 cooking.example/en/soup science.example/de/5190 thesis.example/en/
university.example/courses city-council.example/en/roads www.ablegardens.example/fr/27 blog.stones.example/en/1999
mountain-club.example/en/3 www.train-times.example/de/8080 local-school.example/en/news m.theatre.example/fr/706
www.reading.example/en/2741 blog.notation.example/en/19 thistle.example/es/4410 www.orations.example/en/963/ m.hearth.example/en/55
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()), F.regexp_extract(text, parts, 2)


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host)):  # the longest ends up outermost
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def address_grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by a mark; digits count as one digit."""

    def of(text: Column, mark: str, n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    shown = F.regexp_replace(path, "[0-9]+", "0")
    return F.array_distinct(F.concat(*(of(host, "h", n) for n in GRAMS), *(of(shown, "p", n) for n in GRAMS[:1])))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled addresses as ``url`` and ``label`` (1 unwanted)."""
    rows = ", ".join(f"('https://{url}', {label})" for label, urls in ((1.0, UNWANTED), (0.0, ORDINARY)) for url in urls.split())
    return spark.sql(f"SELECT * FROM VALUES {rows} AS labelled(url, label)")


def fit(labelled: DataFrame) -> PipelineModel:
    """Fit the regression on rows with ``url`` and ``label`` (1 unwanted, 0 ordinary)."""
    rows = labelled.select(address_grams(*host_and_path(F.col("url"))).alias("grams"), F.col("label").cast("double").alias("label"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    regression = LogisticRegression(maxIter=60, regParam=0.005, labelCol="label", featuresCol="features")
    return Pipeline(stages=[hashing, regression]).fit(rows)


def judge(pages: DataFrame, rules: list[Rule], model: PipelineModel) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("decided", deciding_rule(F.col("host"), F.col("path"), rules))
    grams = F.when(F.col("decided").isNull(), address_grams(F.col("host"), F.col("path"))).otherwise(F.array().cast("array<string>"))
    judged = model.transform(ruled.withColumn("grams", grams))
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", learned).alias("verdict"))
