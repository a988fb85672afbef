"""URL filtering: host and path rules first, gradient-boosted trees for every URL no rule covers.

The trees see lexical features only: length, depth, share of digits, character entropy, number
of parameters, and how often the host's suffix is blocked among labelled URLs. They are fitted
on a bounded sample of labelled URLs; by default those that the rules themselves decide.
Everything runs as DataFrame functions and Spark's own tree learner.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.llm.common import free_name, read_table

#: Labelled URLs that the trees are fitted on, at most.
SAMPLE_URLS = 20_000
TREES, DEPTH = 10, 3


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for a null and where there is none."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))


def url_host(url: Column) -> Column:
    """Up to the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest rule that fits, as ``struct<length, rule, verdict>``, or null."""
    fitting = [
        F.when(
            F.endswith(F.concat(F.lit("."), host), F.lit(f".{r.host}")) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting))


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0)).cast("double")


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe a URL's text; a null counts as empty."""
    text = F.coalesce(url, F.lit(""))
    size, letters = F.char_length(text), F.split(text, "")
    occurrences = lambda c: _share(size - F.char_length(F.replace(text, c, F.lit(""))), size)
    return {
        "length": size.cast("double"),
        "depth": F.regexp_count(url_path(text), F.lit("/[^/]")).cast("double"),
        "digits": _share(F.regexp_count(text, F.lit("[0-9]")), size),
        "entropy": F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda e, c: e - F.when(c == "", 0.0).otherwise(occurrences(c) * F.log2(occurrences(c)))),
        "parameters": F.regexp_count(text, F.lit("[?&][^&#]")).cast("double"),
    }


@dataclass
class UrlModel:
    """Fitted trees with the suffix table they rely on; without trees every URL is allowed."""

    suffixes: DataFrame | None = None
    trees: GBTClassificationModel | None = None

    def described(self, urls: DataFrame, url: str, into: str) -> DataFrame:
        """``urls`` with the features of each as a vector ``into``; unknown suffixes count as blocked half the time."""
        numbers, suffix = free_name(urls, "numbers"), free_name(urls, "suffix")
        known = self.suffixes.select(F.col("suffix").alias(suffix), F.col("blocked_share").alias(f"{suffix}_share"))
        df = urls.withColumn(suffix, F.substring_index(url_host(F.col(url)), ".", -1)).join(F.broadcast(known), suffix, "left")
        features = lexical_features(F.col(url)) | {"suffix": F.coalesce(f"{suffix}_share", F.lit(0.5))}
        df = df.withColumns({f"{numbers}_{k}": v for k, v in features.items()})
        inputs = [f"{numbers}_{k}" for k in features]
        return VectorAssembler(inputCols=inputs, outputCol=into).transform(df).drop(suffix, f"{suffix}_share", *inputs)

    def blocked(self, urls: DataFrame, url: str, into: str) -> DataFrame:
        """``urls`` with a boolean ``into``: whether the trees would block the URL."""
        if self.trees is None:
            return urls.withColumn(into, F.lit(False))
        features, raw, chance = (free_name(urls, n) for n in ("features", "raw", "chance"))
        trees = self.trees.copy().setFeaturesCol(features).setRawPredictionCol(raw).setProbabilityCol(chance).setPredictionCol(into)
        return trees.transform(self.described(urls.drop(into), url, features)).withColumn(into, F.col(into) == 1).drop(features, raw, chance)


def fit(labelled: DataFrame, sample_urls: int = SAMPLE_URLS) -> UrlModel:
    """Fit the trees on ``url, blocked`` (boolean): at most ``sample_urls`` different rows, the first by a hash of the URL.

    One half of the sample gives the suffix table, the other half fits the trees, so that they don't trust a suffix more
    than new URLs bear out. A label that holds for part of a host only says nothing about its suffix; such rows have false
    in the optional column ``whole_host``. Both kinds weigh the same, however many of each are labelled. Rows with a null are ignored. Without examples of both kinds in the trees' half
    there is nothing to tell apart, and the model allows every URL.
    """
    whole = F.col("whole_host") if "whole_host" in labelled.columns else F.lit(True)
    rows = labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("label"), whole.alias("whole")).distinct()
    sample = rows.orderBy(F.xxhash64("url"), "url", "label").limit(sample_urls).persist()
    try:
        for_trees = F.pmod(F.xxhash64(F.lit("half"), "url"), F.lit(2)) == 0
        sizes = {row["label"]: row["count"] for row in sample.where(for_trees).groupBy("label").count().collect()}
        if len(sizes) < 2:
            return UrlModel()
        weight = F.when(F.col("label") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0]) * sum(sizes.values()) / 2
        suffix = F.substring_index(url_host(F.col("url")), ".", -1).alias("suffix")
        shares = sample.where(~for_trees & F.col("whole")).groupBy(suffix).agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("blocked_share"))
        model = UrlModel(small_table(labelled.sparkSession, {row["suffix"]: row["blocked_share"] for row in shares.collect()}))
        model.trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, weightCol="weight").fit(
            model.described(sample.where(for_trees).withColumn("weight", weight), "url", "features")
        )
        return model
    finally:
        sample.unpersist()


def small_table(spark: SparkSession, shares: dict[str, float]) -> DataFrame:
    """``suffix, blocked_share`` for each of the suffixes, of which there are no more than sampled URLs."""
    return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(shares)), "map<string,double>")).alias("suffix", "blocked_share"))


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[UrlRule, ...] = RULES, model: UrlModel | None = None) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``: the longest fitting rule decides, else the trees.

    ``rule`` is null where none fits. A null URL, or one without ``://``, has an empty host and path, and is judged by
    the trees like any other. Columns of those four names are replaced; rows are neither added nor dropped.
    """
    held = {n: free_name(pages, n) for n in ("url_host", "url_path", "url_rule", "url_blocked")}
    ruled = pages.withColumns({held["url_host"]: url_host(F.col(url)), held["url_path"]: url_path(F.col(url))})
    ruled = ruled.withColumn(held["url_rule"], matching_rule(F.col(held["url_host"]), F.col(held["url_path"]), rules))
    if model is None:
        rule = F.col(held["url_rule"])
        model = fit(ruled.select(F.col(url).alias("url"), (rule.verdict == "block").alias("blocked"), (F.instr(rule.rule, "/") == F.length(rule.rule)).alias("whole_host")))
    judged = model.blocked(ruled, url, held["url_blocked"])
    results = {
        "host": F.col(held["url_host"]),
        "path": F.col(held["url_path"]),
        "rule": F.col(held["url_rule"]).rule,
        "verdict": F.coalesce(F.col(held["url_rule"]).verdict, F.when(F.col(held["url_blocked"]), "block").otherwise("allow")),
    }
    return judged.select(*[c for c in pages.columns if c not in results], *[v.alias(k) for k, v in results.items()])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")
