"""URL filter: allow and block rules, and boosted trees on the URL's own letters where no rule fits."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .trees import BoostedTrees, fit_trees

#: (verdict, host and path prefix): a rule also covers the host's subdomains.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Labelled URLs that a model is fitted on, at most.
TRAINING_ROWS = 20_000


def url_part(url: Column, part: int) -> Column:
    """Host (1) with A-Z in lower case, or path (2), of a URL; empty without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase) if part == 1 else found


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that covers a host and path, as a struct of rule and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


class UrlModel:
    """Boosted trees on lexical features, with the allowed share of each host suffix as one of them."""

    def __init__(self, urls: list[str], allowed: np.ndarray):
        """Half of the URLs give the suffix shares and the other half the trees, so neither sees its own answers."""
        self.suffixes: dict[str, tuple[float, float]] = {}
        half = len(urls) // 2
        self.prior = (allowed.sum() + 1) / (len(allowed) + 2)
        for url, good in zip(urls[:half], allowed[:half]):
            for suffix in self.suffixes_of(url):
                n, yes = self.suffixes.get(suffix, (0.0, 0.0))
                self.suffixes[suffix] = (n + 1, yes + good)
        self.trees: BoostedTrees = fit_trees(self.features(urls[half:]), allowed[half:], trees=60)

    @staticmethod
    def suffixes_of(url: str) -> tuple[str, str]:
        """The last label and the last two labels of the host."""
        rest = url.partition("://")[2].replace("?", "/").replace("#", "/")
        labels = rest.partition("/")[0].lower().rsplit(".", 2)
        return labels[-1], ".".join(labels[-2:])

    def features(self, urls: list[str]) -> np.ndarray:
        """Length, depth, digit ratio, entropy, parameters, host shape, and suffix statistics of each URL."""
        rows = np.zeros((len(urls), 14))
        for row, url in enumerate(urls):
            raw = np.frombuffer(url.encode(), np.uint8)
            n = max(1, len(raw))
            share = np.bincount(raw, minlength=1)
            share = share[share > 0] / n
            address, _, query = url.partition("#")[0].partition("?")
            host, _, path = address.partition("://")[2].partition("/")
            rates = []
            for suffix in self.suffixes_of(url):
                seen, yes = self.suffixes.get(suffix, (0.0, 0.0))
                rates += [(yes + 4 * self.prior) / (seen + 4), np.log1p(seen)]
            rows[row] = (
                len(raw), path.count("/") + bool(path), ((raw >= 48) & (raw <= 57)).sum() / n,
                -(share * np.log2(share)).sum(), query.count("=") + query.count("&"), len(host), host.count("."),
                len(path), url.count("-") + url.count("_"), "#" in url, *rates,
            )
        return rows

    def score(self, urls: list[str]) -> np.ndarray:
        """Chance, 0 to 1, that each URL is one to allow."""
        return self.trees.score(self.features(urls))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """page_id, host, path, rule, verdict and score for every row of ``pages``.

    URLs that a rule covers are the labelled ones: a bounded sample of them,
    each taken once however many pages have it, trains the model, which judges
    the rest. Null or malformed URLs have empty
    host and path, no rule, and the model's verdict on their text.
    """
    split = pages.select("page_id", "url", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"))
    ruled = split.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    sample = (
        ruled.where("found is not null").select("url", (F.col("found.verdict") == "allow").alias("allowed"))
        .distinct().orderBy(F.xxhash64("url"), "url").limit(max_rows).toPandas()
    )
    model = UrlModel(sample["url"].tolist(), sample["allowed"].to_numpy(np.float64))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="url").assign(score=model.score(batch["url"].fillna("").tolist()))

    return (
        ruled.select("page_id", "url", "host", "path", "found.rule", "found.verdict")
        .mapInPandas(score, "page_id long, host string, path string, rule string, verdict string, score double")
        .withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") >= 0.5, "allow").otherwise("block")))
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
