"""URL filter: prefix rules on hosts and paths first, boosted trees on lexical features for the rest.

The trees see only the address: its length, depth, digit share, entropy, numbers of parameters and
separators, and how often addresses under the same suffix were labelled as unwanted. Everything
runs as built-in column functions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorfolio.session import materialize

MOST_TRAINING_URLS = 20_000

#: Words of host names that mark an address as unwanted when no labels are at hand.
UNWANTED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra", "warez")

FEATURES = ("length", "host_length", "labels", "hyphens", "depth", "parameters", "digit_share", "entropy", "suffix_rate")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null. ``rules`` holds (verdict, host, path)."""
    out = None
    for verdict, name, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1:])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        value = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _lexical(urls: DataFrame) -> DataFrame:
    """Adds the features that need only the address itself, and its suffix."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = host_and_path(F.col("url"))
    size = F.greatest(F.length("host"), F.lit(1))
    counts = F.transform(F.array_distinct(F.split("host", "")), lambda c: F.length("host") - F.length(F.replace("host", c)))
    entropy = F.aggregate(counts, F.lit(0.0), lambda total, n: total - F.when(n > 0, n / size * F.log2(n / size)).otherwise(0.0))
    return (
        urls.withColumns({"host": host, "path": path})
        .withColumns({
            "suffix": _suffix(F.col("host")),
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "labels": F.regexp_count("host", F.lit(r"\.")).cast("double"),
            "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
            "depth": F.regexp_count("path", F.lit("/")).cast("double"),
            "parameters": F.regexp_count(url, F.lit("[?&]")).cast("double"),
            "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
            "entropy": entropy,
        })
    )


def labelled_by_host_words(urls: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS) -> DataFrame:
    """(url, label): 1 where a part of the host name between dots and hyphens is one of ``words``."""
    host, _ = host_and_path(F.col("url"))
    parts = F.split(host, "[.-]")
    return urls.select("url", F.arrays_overlap(parts, F.array(*map(F.lit, words))).cast("int").alias("label"))


class UrlClassifier:
    """Boosted trees with the suffix statistics that they were trained with."""

    def __init__(self, trees: GBTClassificationModel | None, suffixes: DataFrame, usual: float):
        self.trees, self.suffixes, self.usual = trees, suffixes, usual

    @classmethod
    def fit(cls, labelled: DataFrame, most: int = MOST_TRAINING_URLS, rounds: int = 10, depth: int = 3) -> UrlClassifier:
        """Train on (url, label). The suffix statistics count all distinct addresses; the trees
        learn from the ``most`` first of them by hash.

        With labels of one class only there is nothing to learn, and that class is the answer.
        """
        distinct = labelled.where("url is not null and label in (0, 1)").groupBy("url").agg(F.max("label").alias("label"))
        suffix = _suffix(host_and_path(F.col("url"))[0]).alias("suffix")
        counts = materialize(distinct.groupBy(suffix).agg(F.count("*").alias("n"), F.sum("label").alias("n_unwanted")))
        usual = counts.agg(F.coalesce(F.sum("n_unwanted") / F.sum("n"), F.lit(0.0))).first()[0]
        suffixes = counts.select("suffix", ((F.col("n_unwanted") + 5 * F.lit(usual)) / (F.col("n") + 5)).alias("suffix_rate"))
        sample = _lexical(distinct.orderBy(F.xxhash64("url"), "url").limit(most)).cache()
        total, unwanted = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        if unwanted in (0, total):
            return cls(None, suffixes, usual)
        share = unwanted / total
        rows = sample.join(suffixes, "suffix").withColumn("weight", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
        learner = GBTClassifier(labelCol="label", weightCol="weight", maxIter=rounds, maxDepth=depth, seed=1)
        return cls(learner.fit(_assembled(rows)), suffixes, usual)

    def verdicts(self, urls: DataFrame) -> DataFrame:
        """``urls`` (with url) and its host, path and ``unwanted``, whether the trees reject it."""
        kept = [c for c in urls.columns if c not in ("host", "path", "unwanted")]
        rows = _lexical(urls.select(*kept)).join(self.suffixes, "suffix", "left").fillna(self.usual, ["suffix_rate"])
        judged = self.trees.transform(_assembled(rows)).withColumn("unwanted", F.col("prediction") == 1) if self.trees else rows.withColumn("unwanted", F.lit(self.usual >= 0.5))
        return judged.select(*kept, "host", "path", "unwanted")


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], classifier: UrlClassifier) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, the rule that decides or null, and a verdict.

    A rule (verdict, host, path) fits its host and all subdomains if the path starts with the
    rule's; the longest wins. Without a rule the classifier's verdict counts. Null addresses and
    those without ``://`` have an empty host and path and fit no rule. Repeated rows are judged
    each; other columns are ignored.
    """
    judged = classifier.verdicts(pages.select("page_id", "url"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("fit", rule).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("unwanted"), "block").otherwise("allow")).alias("verdict"),
    )
