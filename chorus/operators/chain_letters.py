"""Chain letters: long passages that several users sent on, whatever they wrote around them.

Windows of a fixed number of words are compared across all messages, and the length doubles
from round to round: a window is named by the names of its two halves.  Only windows with enough
senders stay, so each round has less to do.  A passage that can't grow starts with a window
that doesn't always follow the same word and ends with one that isn't always followed by the same
word; any length between two rounds is named by these two, overlapping, windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.session import stored


def _name(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _texts(feed: DataFrame, min_words: int) -> DataFrame:
    """Each sender's different texts of enough words, stored: [text, sender, sent_ms, words]."""
    # Words are lower-cased one by one: a lower-cased letter may hold a mark that isn't one.
    words = F.transform(F.regexp_extract_all("message", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)
    long = feed.where(F.col("sender").isNotNull()).select("sender", "sent_ms", words.alias("words")).where(F.size("words") >= min_words)
    return stored(long.groupBy("sender", "words").agg(F.min("sent_ms").alias("sent_ms")).withColumn("text", F.monotonically_increasing_id()))


def _first_windows(texts: DataFrame, size: int) -> DataFrame:
    """Every window of ``size`` words with its place, name and the words around it, empty at an end of the text."""
    word = lambda at: F.coalesce(F.get("words", at), F.lit(""))
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - size), lambda at: F.struct(
        at.alias("at"), _name(F.array_join(F.slice("words", at + 1, size), " ")).alias("name"),
        F.when(at > 0, word(at - 1)).otherwise("").alias("before"), word(at + size).alias("after"),
    ))
    return texts.select("text", "sender", "sent_ms", F.inline(windows))


def _shared(windows: DataFrame, min_senders: int) -> DataFrame:
    """Texts with their windows that have enough senders, in order, stored: [text, sender, sent_ms, windows]."""
    around = [f(c).alias(f"{f.__name__}_{c}") for c in ("before", "after") for f in (F.min, F.max)]
    by_sender = windows.groupBy("name", "sender").agg(*around)
    varies = lambda c: (F.min(f"min_{c}") != F.max(f"max_{c}")) | (F.min(f"min_{c}") == "")
    names = by_sender.groupBy("name").agg(F.count(F.lit(1)).alias("senders"), varies("before").alias("starts"), varies("after").alias("ends"))
    kept = windows.join(names.where(F.col("senders") >= min_senders).drop("senders"), "name")
    window = F.struct("at", "name", "before", "after", "starts", "ends")
    return stored(kept.groupBy("text", "sender", "sent_ms").agg(F.array_sort(F.collect_list(window)).alias("windows")))


def _doubled(shared: DataFrame, size: int) -> DataFrame:
    """Windows of twice the size, from two that follow each other without a gap."""
    second = lambda i: F.get("windows", i + size)
    pairs = F.transform("windows", lambda w, i: F.when(second(i)["at"] == w["at"] + size, F.struct(
        w["at"].alias("at"), _name(w["name"], second(i)["name"]).alias("name"), w["before"].alias("before"), second(i)["after"].alias("after"),
    )))
    return shared.select("text", "sender", "sent_ms", F.inline(F.filter(pairs, lambda p: p.isNotNull())))


def _passages(shared: DataFrame, size: int, min_senders: int) -> DataFrame:
    """Passages of ``size`` to twice as many words that can't grow: [text, at, words, senders, first_sent_ms]."""
    starts = F.filter(F.transform("windows", lambda w, i: F.struct(w.alias("first"), i.alias("i"))), lambda s: s["first"]["starts"])
    # Without a gap between them, two windows are as far apart in the text as in the array.
    lasts = lambda s: F.filter(F.slice("windows", s["i"] + 1, size), lambda w, d: w["ends"] & (w["at"] == s["first"]["at"] + d))
    found = shared.select("text", "sender", "sent_ms", F.explode(starts).alias("s"), "windows").select(
        "text", "sender", "sent_ms", F.col("s.first").alias("first"), F.explode(lasts(F.col("s"))).alias("last")
    )
    # Senders are counted for the passage itself and for each way to add one word.
    side = lambda n, word: F.struct(F.lit(n).alias("side"), word.alias("word"))
    sides = F.array(side(0, F.lit("")), side(1, F.col("first.before")), side(2, F.col("last.after")))
    passage = ["head", "tail", "words"]
    held = found.select(
        F.col("first.name").alias("head"), F.col("last.name").alias("tail"), (F.col("last.at") - F.col("first.at") + size).alias("words"),
        "sender", "sent_ms", F.struct("text", F.col("first.at").alias("at")).alias("place"), F.inline(sides),
    ).where("side = 0 OR word <> ''")
    first = [F.min("sent_ms").alias("sent_ms"), F.min("place").alias("place")]
    counted = held.groupBy(*passage, "side", "word", "sender").agg(*first).groupBy(*passage, "side", "word").agg(F.count(F.lit(1)).alias("n"), *first)
    senders = F.max(F.when(F.col("side") == 0, F.col("n")))
    longer = F.coalesce(F.max(F.when(F.col("side") > 0, F.col("n"))), F.lit(0))
    whole = counted.groupBy(*passage).agg(senders.alias("senders"), longer.alias("longer"), F.min("sent_ms").alias("first_sent_ms"), F.min("place").alias("place"))
    return whole.where((F.col("senders") >= min_senders) & (F.col("longer") < F.col("senders"))).select("place.*", "words", "senders", "first_sent_ms")


def chain_letters(feed: DataFrame, min_words: int = 12, min_senders: int = 3) -> DataFrame:
    """[passage, words, senders, first_sent_ms]: passages of at least ``min_words`` words and ``min_senders`` senders.

    Words are runs of letters and digits in lower case.  A passage is left out if adding a word at
    its front or end keeps all its senders.  Messages without a sender count for nothing; a
    passage whose messages all lack a time has a null one.
    """
    texts = _texts(feed, min_words)
    size, found = min_words, []
    shared = _shared(_first_windows(texts, size), min_senders)
    while not found or not shared.isEmpty():
        found.append(_passages(shared, size, min_senders))
        shared = _shared(_doubled(shared, size), min_senders)
        size *= 2
    places = reduce(DataFrame.unionAll, found).withColumnRenamed("words", "n")
    return places.join(texts.select("text", "words"), "text").select(
        F.array_join(F.slice("words", F.col("at") + 1, F.col("n")), " ").alias("passage"), F.col("n").cast("long").alias("words"), "senders", "first_sent_ms"
    )
