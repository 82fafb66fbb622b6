"""Judge web addresses: by rules for hosts and paths, and where none fits by a learned model.

The model is a logistic regression on hashed character n-grams of host and path.  It learns
from a small table of labelled addresses on the driver; tasks then score whole batches of
addresses in numpy.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.words import scramble

# Lengths of the n-grams, and slots they are hashed to.
GRAMS, SLOTS = (3, 4, 5), 1 << 18
# Characters that are taken apart at once, besides those of one long address.
CHARACTERS = 1 << 18
# Labelled addresses that serve for training at most.
TRAINING_ROWS = 20_000
LABELLED_URLS = Path(__file__).with_name("labelled_urls.txt")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path; both empty for null or without ``://``."""
    rest = F.coalesce(F.try_element_at(F.split(F.col(url).cast("string"), "://", 2), F.lit(2)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled addresses that come with this module: [url, blocked]."""
    lines = [line.split(" ", 1) for line in LABELLED_URLS.read_text().splitlines() if not line.startswith("#")]
    return spark.createDataFrame([(url, verdict == "block") for verdict, url in lines], "url string, blocked boolean")


def gram_slots(texts: list[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every n-gram of the texts, each marked at its start and end."""
    marked = [f"\x02{t}\x03" for t in texts]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(marked)), [len(t) for t in marked])
    owners, slots = [], []
    for n in GRAMS:
        size = max(len(points) - n + 1, 0)
        key = np.full(size, seed * 16 + n, np.uint64)
        for i in range(n):
            key = scramble(key) + points[i : size + i]
        inside = owner[:size] == owner[len(points) - size :]
        owners.append(owner[:size][inside])
        slots.append((scramble(key[inside]) % np.uint64(SLOTS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(slots)


def url_features(hosts: list[str], paths: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Address, slot and value of each feature; the values of host and path have length 1 each."""
    parts = []
    for seed, texts in enumerate((hosts, paths)):
        owner, hashed = gram_slots(texts, seed)
        row, slot = np.divmod(np.unique(owner * SLOTS + hashed), SLOTS)
        parts.append((row, slot, 1 / np.sqrt(np.bincount(row, minlength=len(texts)))[row]))
    return tuple(map(np.concatenate, zip(*parts)))


def fit_url_model(labelled: DataFrame, rows: int = TRAINING_ROWS, penalty: float = 0.001, steps: int = 400) -> np.ndarray:
    """Weights of the slots, and last the intercept, learned from [url, blocked].

    Of more than ``rows`` addresses, those with the smallest hashes are used.  Both verdicts
    weigh the same in sum.  Rows without an address or a verdict are left out; without any of
    one verdict, the model always gives the other.
    """
    host, path = host_and_path()
    sample = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").orderBy(F.xxhash64("url", "blocked"), "url").limit(rows)
    taken = sample.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("blocked")).toArrow()
    y = taken["blocked"].to_numpy()
    weights = np.zeros(SLOTS + 1)
    if not 0 < y.sum() < len(y):
        weights[-1] = 0.0 if not len(y) else 20 * y[0] - 10
        return weights
    row, slot, value = url_features(taken["host"].to_pylist(), taken["path"].to_pylist())
    share = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    # Accelerated gradient descent; features have length 2 at most, so this step is short enough.
    ahead, step = weights.copy(), 1.0
    for n in range(steps):
        margin = np.bincount(row, ahead[slot] * value, len(y)) + ahead[-1]
        error = share * (1 / (1 + np.exp(-margin)) - y)
        gradient = np.append(np.bincount(slot, error[row] * value, SLOTS) + penalty / len(y) * ahead[:-1], error.sum())
        before, weights = weights, ahead - step * gradient
        ahead = weights + n / (n + 3) * (weights - before)
    return weights


def score_urls(hosts: list[str], paths: list[str], weights: np.ndarray) -> np.ndarray:
    """The chance that each address should be blocked, a bounded number of characters at a time."""
    room = np.cumsum([len(h) + len(p) for h, p in zip(hosts, paths)]) // CHARACTERS
    ends = [*np.flatnonzero(np.diff(room)) + 1, len(hosts)]
    scores = []
    for start, end in zip([0, *ends], ends):
        row, slot, value = url_features(hosts[start:end], paths[start:end])
        scores.append(1 / (1 + np.exp(-np.bincount(row, weights[slot] * value, end - start) - weights[-1])))
    return np.concatenate(scores)


def fitting_rule(rules: list[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """[rule, verdict] of the longest of ``rules`` (verdict, host, path) that fits, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's.  Of equally
    long rules the first counts.
    """
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda r: ((host == r[1]) | host.endswith(f".{r[1]}")) & path.startswith(r[2])
    return F.coalesce(F.lit(None), *[F.when(fits(r), F.struct(F.lit(r[1] + r[2]).alias("rule"), F.lit(r[0]).alias("verdict"))) for r in ordered])


def judge_urls(pages: DataFrame, weights: np.ndarray, rules: list[tuple[str, str, str]] = (), url: str = "url") -> DataFrame:
    """``pages`` with [host, path, rule, verdict, block_score]; columns of these names are replaced.

    The verdict is ``allow`` or ``block``: that of the longest fitting rule, or else the
    model's.  A null address, or one without ``://``, has an empty host and path and is judged
    by the model all the same.  Repeated rows stay, each with its verdict.
    """
    spark = pages.sparkSession
    model = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def chance(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(score_urls(hosts.tolist(), paths.tolist(), model.value))

    host, path = host_and_path(url)
    judged = pages.withColumns({"host": host, "path": path}).withColumn("block_score", chance("host", "path"))
    found = fitting_rule(list(rules), F.col("host"), F.col("path")) if rules else F.lit(None).cast("struct<rule: string, verdict: string>")
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.withColumns({"rule": found["rule"], "verdict": F.coalesce(found["verdict"], learned)})
