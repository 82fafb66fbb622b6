import re

import numpy as np
from pyspark.sql import functions as F

from chorus.llm import url_filter

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
URLS = [
    None, "", "no scheme/x", "http://", "://", "http://A.Example.NET", "http://a.example.net/", "https://a.example.net/en/1?x#y", "http://example.net/en",
    "http://myexample.com/de/", "http://Example.com/de/1#/x", "http://x.org/fr/", "http://org/fr/2", "http://x.org/FR/", "http://x.org?u=http://y.net/",
    "http://é.org#a?b/c", "a\nhttp://b.net/c\nd?e", "http://ÀB.com/\U0001F600", "http://" + "a." * 50_000 + "net/" + "p" * 200_000,
]


def expected(url):
    """Host, path and rule, by cutting the address up piece by piece."""
    if "://" not in (url or ""):
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [h + p for _, h, p in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return host, path, max(fits, key=len) if fits else None


def test_rules_agree_with_cutting_up_addresses(spark):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    verdicts = {h + p: v for v, h, p in RULES}
    rows = url_filter.judge_urls(pages, np.zeros(url_filter.SLOTS + 1) - 1, RULES).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        host, path, rule = expected(URLS[r.page_id])
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdicts.get(rule, "allow"))


def test_model_judges_addresses_it_never_saw(spark):
    labelled = url_filter.labelled_urls(spark).coalesce(1).cache()
    right = total = 0
    # Most words stand in two or three addresses only, so few may be missing from training at a time.
    for fold in range(6):
        held_out = F.pmod(F.xxhash64("url"), F.lit(6)) == fold
        weights = url_filter.fit_url_model(labelled.where(~held_out))
        judged = url_filter.judge_urls(labelled.where(held_out), weights)
        right += judged.where((F.col("verdict") == "block") == F.col("blocked")).count()
        total += judged.count()
    assert total == labelled.count() and right > 0.7 * total


def test_one_verdict_empty_and_repeated_rows(spark):
    schema = "url string, blocked boolean"
    table = lambda rows: spark.createDataFrame(rows, schema)
    verdicts = lambda weights: [r.verdict for r in url_filter.judge_urls(table([("http://a.com/b", None), ("http://a.com/b", None)]), weights).collect()]
    assert verdicts(url_filter.fit_url_model(table([("http://x.com", True), (None, False), ("http://y.com", None)]))) == ["block"] * 2
    assert verdicts(url_filter.fit_url_model(table([("http://x.com", False)]))) == ["allow"] * 2
    assert url_filter.judge_urls(table([]), url_filter.fit_url_model(table([]))).count() == 0


def test_scores_agree_with_dense_features():
    hosts, paths = ["casino.com", "library.org", "a"], ["/x", "", "/x"]
    row, slot, value = url_filter.url_features(hosts, paths)
    dense = np.zeros((3, url_filter.SLOTS))
    dense[row, slot] = value
    # Host and path have length 1 each; an empty path still has its two marks, too few for an n-gram.
    assert np.allclose((dense**2).sum(axis=1), [2, 1, 2])
    weights = np.random.default_rng(1).normal(size=url_filter.SLOTS + 1)
    assert np.allclose(url_filter.score_urls(hosts, paths, weights), 1 / (1 + np.exp(-(dense @ weights[:-1] + weights[-1]))))
