import re

import numpy as np
from pyspark.sql import functions as F

from riskweave.llm import urls


def brute(url):
    """Host, path, and longest rule, read off the URL step by step."""
    rest = (url or "").split("://", 1)
    if len(rest) < 2:
        return "", "", None
    host = re.split("[/?#]", rest[1])[0]
    path = re.split("[?#]", rest[1][len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for _, rule in urls.RULES:
        at, _, prefix = rule.partition("/")
        if ("." + host).endswith("." + at) and path.startswith("/" + prefix):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_rules_and_parts(spark, data_dir):
    odd = [
        None, "", "no scheme.net/", "http://NET/", "http://net", "http://x.net?a=/en/", "ftp://a.b://c.net/x", "http://mynet/x",
        "http://Example.NET/en/1", "http://badexample.net/en/", "http://example.net/EN/", "http://É.org/fr/ä", "://org/fr/#/de/",
        "http://example.com:80/de/", "http://x.example.com/de/\nnext", "http://example.com/de",
    ]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(odd)], "page_id long, url string, host string")
    for table in (pages, spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")):
        known = {r.page_id: r.url for r in table.collect()}
        rows = urls.judge_urls(table).collect()
        assert len(rows) == len(known)
        verdict = {rule: v for v, rule in urls.RULES}
        for r in rows:
            assert (r.host, r.path, r.rule) == brute(known[r.page_id]), known[r.page_id]
            assert r.verdict in ("allow", "block") and 0 <= r.score <= 1
            assert r.rule is None or r.verdict == verdict[r.rule]


def test_model_generalises_to_urls_without_a_rule():
    """Made-up URLs: long numbers and many parameters mark the ones to block."""
    rng = np.random.default_rng(2)
    allowed = rng.random(3000) < 0.5
    made = [
        f"http://site{i % 50}.test/{'story' if ok else i * 7919}{'' if ok else '?a=1&b=2&c=' + str(i)}"
        for i, ok in enumerate(allowed)
    ]
    model = urls.UrlModel(made[:2000], allowed[:2000].astype(float))
    assert ((model.score(made[2000:]) >= 0.5) == allowed[2000:]).mean() > 0.98


def test_copies_of_a_page_do_not_change_verdicts(spark):
    """Made-up URLs, each on 20 pages: the model learns from as many URLs as if each stood on one."""
    made = [f"http://{('example.net/en', 'shop.net', 'site.test')[i % 3]}/{i * 7919}" for i in range(600)]
    once = spark.createDataFrame([*enumerate(made)], "page_id long, url string")
    often = once.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20))))
    expected = {tuple(r) for r in urls.judge_urls(once, max_rows=200).collect()}
    assert {tuple(r) for r in urls.judge_urls(often, max_rows=200).collect()} == expected


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(pages).count() == 0
    assert pages.select(urls.url_part(F.col("url"), 1)).count() == 0
