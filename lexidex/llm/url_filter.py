"""URL verdicts: a list of rules first, then gradient-boosted trees on the URL's spelling.

A rule names a host and the beginning of a path. It covers the host and its subdomains, and
the longest rule that fits decides. The trees judge the other URLs. They learn from
labelled URLs, by default those that the rules decide, and see lengths, path depth, digits,
entropy, query parameters and how often labelled URLs of the same host suffix are blocked. While
they learn, these rates come from the other half of the labelled URLs: a rate that held the URL's
own label would give it away, and the trees would look at nothing else.

The trees are fitted on at most ``max_labelled`` distinct labelled URLs, chosen by hash;
every URL is judged.

Defined cases: a null URL, or one without ``://``, has an empty host and path, and the trees
judge it; without any labelled URL nothing is blocked; other columns pass through, and
columns of the same names as the results are replaced.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexidex.session import materialize


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


FEATURES = {
    "f_length": "length(_url)",
    "f_host": "length(host)",
    "f_labels": "size(split(host, '[.]'))",
    "f_depth": "size(filter(split(path, '/'), x -> x != ''))",
    "f_digits": "length(regexp_replace(_url, '[^0-9]+', '')) / greatest(length(_url), 1)",
    "f_hyphens": "length(regexp_replace(_url, '[^-_]+', ''))",
    "f_parameters": "size(filter(split(regexp_extract(_url, '[?]([^#]*)', 1), '&'), x -> x != ''))",
    "f_entropy": """-aggregate(transform(array_distinct(split(_url, '')),
        c -> length(_url) - length(replace(_url, c, ''))), 0D,
        (sum, n) -> sum + if(n > 0, n / length(_url) * log2(n / length(_url)), 0))""",
    "f_suffix": "coalesce(suffix_rate, 0.5D)",
    "f_domain": "coalesce(domain_rate, 0.5D)",
}
_SUFFIXES = {"suffix": 1, "domain": 2}
EVERYTHING = -1


def with_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host``, lower-cased in A-Z, and ``path``."""
    part = lambda n: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return (urls.drop("host", "path")
            .withColumn("host", F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase))
            .withColumn("path", part(2)))


def _fits(rule: Rule) -> Column:
    inside = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
    return inside & F.col("path").startswith(rule.path)


def with_rules(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """``urls`` (host, path) with the longest fitting ``rule`` and its ``ruled`` verdict. The
    rules are a short list that becomes part of the plan."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    none = F.lit(None).cast("string")
    return urls.withColumn("rule", F.coalesce(none, *(F.when(_fits(r), r.host + r.path) for r in longest))).withColumn(
        "ruled", F.coalesce(none, *(F.when(_fits(r), r.verdict) for r in longest)))


def blocked_rates(sample: DataFrame) -> dict[str, DataFrame]:
    """How often the URLs of a host suffix are blocked, by the half (``_half``) of ``sample`` that
    asks: halves 0 and 1 are told about each other, and ``EVERYTHING`` about both."""
    told = sample.withColumn("_half", F.explode(F.array(1 - F.col("_half"), F.lit(EVERYTHING))))
    return {name: told.groupBy(F.substring_index("host", ".", -labels).alias(f"_{name}"), "_half").agg(
                ((F.sum("_blocked") + 5) / (F.count("*") + 10)).alias(f"{name}_rate")).transform(materialize)
            for name, labels in _SUFFIXES.items()}


def _with_features(urls: DataFrame, rates: dict[str, DataFrame]) -> DataFrame:
    for name, labels in _SUFFIXES.items():
        urls = urls.withColumn(f"_{name}", F.substring_index("host", ".", -labels)).join(
            rates[name], [f"_{name}", "_half"], "left").drop(f"_{name}")
    urls = urls.withColumn("_url", F.coalesce("url", F.lit("")))
    for name, formula in FEATURES.items():
        urls = urls.withColumn(name, F.expr(f"cast({formula} as double)"))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(
        urls.drop("_url", "_half", *(f"{n}_rate" for n in _SUFFIXES))).drop(*FEATURES)


def judge(urls: DataFrame, rules: list[Rule], labelled: DataFrame | None = None,
          max_labelled: int = 50_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """``urls`` (url) with host, path, rule and ``verdict`` (block or allow). ``labelled``
    holds url and verdict."""
    ruled = with_rules(with_parts(urls.drop("rule", "ruled", "verdict")), rules)
    if labelled is None:
        labelled = ruled.where("ruled is not null").select("url", F.col("ruled").alias("verdict"))
    sample = (with_parts(labelled.where("url is not null").select("url", "verdict").distinct())
              .withColumn("_blocked", (F.col("verdict") == "block").cast("double"))
              .withColumn("_half", F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2)).cast("int"))
              .orderBy(F.xxhash64("url"), "verdict").limit(max_labelled).transform(materialize))
    if sample.isEmpty():
        return ruled.withColumn("verdict", F.coalesce("ruled", F.lit("allow"))).drop("ruled")
    rates = blocked_rates(sample)
    boosted = GBTClassifier(labelCol="_blocked", featuresCol="_features", predictionCol="_blocks",
                            maxIter=trees, maxDepth=depth, stepSize=0.2, seed=1)
    boosted.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    model = boosted.fit(_with_features(sample, rates))
    judged = model.transform(_with_features(ruled.withColumn("_half", F.lit(EVERYTHING)), rates))
    own = F.when(F.col("_blocks") == 1, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("ruled", own)).drop(
        "ruled", "_features", "_raw", "_probability", "_blocks")
