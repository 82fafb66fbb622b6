"""Find benchmark passages in a corpus with a prefix-filtered set join.

Every run of ``window`` words of a benchmark item is a record: the set of its short word
shingles.  A text contains the run only if it contains all of them, so one shingle, the
record's prefix, is enough to find every candidate; taking the one that is rarest in the
corpus keeps candidates few.  The shingle's place in the run fixes where the run would
start, the text's length bounds it, and a word-by-word comparison decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.key_filter import build_filter, may_contain
from chorus.llm.locators import ROW, drop_found
from chorus.llm.words import hash_words, map_batches, shingle_hashes, split_words, text_bytes
from chorus.session import cut_lineage

WINDOW = 10
SHINGLE = 3


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, item: str = "item_id", text: str = "text") -> DataFrame:
    """[item, passage]: every run of ``window`` words of every item, once per item.

    An item with fewer words is one passage; an item without words has none.
    """

    def runs(items: list, texts: list) -> dict[str, object]:
        out: dict[str, list] = {"item": [], "passage": []}
        for name, content in zip(items, texts):
            words = split_words(content)
            for start in range(max(1, len(words) - window + 1) if words else 0):
                out["item"].append(name)
                out["passage"].append(b" ".join(words[start : start + window]).decode())
        return out

    return map_batches(
        benchmark.select(F.col(item).cast("string"), text_bytes(text)), runs, "item string, passage string"
    ).distinct()


def _shingles_of(passages: DataFrame, width: int) -> DataFrame:
    """[passage, n_words, key, offset]: the hashed shingles of each passage."""

    def shingles(texts: list) -> dict[str, object]:
        out: dict[str, list] = {"passage": [], "n_words": [], "key": [], "offset": []}
        for passage in texts:
            words = passage.encode().split(b" ")
            for offset, key in enumerate(shingle_hashes(hash_words(words), width).view(np.int64).tolist()):
                out["passage"].append(passage)
                out["n_words"].append(len(words))
                out["key"].append(key)
                out["offset"].append(offset)
        return out

    return map_batches(passages, shingles, "passage string, n_words int, key long, offset int")


def _corpus_keys(texts: list, widths: list[int], wanted: np.ndarray) -> tuple[list, list]:
    """Per text: its words and, per width, the starts and keys of shingles that pass the filter."""
    words = [split_words(t) for t in texts]
    found = []
    for w in words:
        hashes = hash_words(w)
        own = []
        for width in widths:
            if len(w) >= width:
                keys = shingle_hashes(hashes, width)
                starts = np.flatnonzero(may_contain(wanted, keys))
                if len(starts):
                    own.append((width, starts, keys[starts]))
        found.append(own)
    return words, found


def rarest_shingles(documents: DataFrame, passages: DataFrame, width: int = SHINGLE, text: str = "text") -> DataFrame:
    """[passage, n_words, key, offset, width]: each distinct passage with its rarest shingle.

    Shingles are counted over the whole corpus; each batch adds up its own counts first.
    """
    shingles = cut_lineage(_shingles_of(passages, width))
    widths = [r[0] for r in shingles.select(F.least("n_words", F.lit(width))).distinct().collect()]
    wanted = build_filter(shingles)

    def count(texts: list) -> dict[str, object]:
        keys = [k for own in _corpus_keys(texts, widths, wanted)[1] for _, _, k in own]
        values, counts = np.unique(np.concatenate(keys) if keys else np.empty(0, np.uint64), return_counts=True)
        return {"key": values.view(np.int64), "n": counts}

    counts = map_batches(documents.select(text_bytes(text)), count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rarest = shingles.join(counts, "key", "left").groupBy("passage", "n_words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")).alias("first")
    )
    return rarest.select("passage", "n_words", "first.key", "first.offset", F.least("n_words", F.lit(width)).alias("width"))


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE,
    doc_id: str = "doc_id", text: str = "text", item: str = "item_id",
) -> tuple[DataFrame, DataFrame]:
    """(texts, hits): one row per document, and one per place where a benchmark passage stands.

    ``texts`` is [row, doc_id, n_words]; ``hits`` is [row, start, end, item] with word
    positions from 0, end exclusive, one row per item that holds the passage.  ``row`` tells
    documents apart when ids repeat or are null.  Null and empty texts have no words and no
    hits; an empty table on either side gives no hits; other columns are not read.
    """
    windows = cut_lineage(benchmark_windows(benchmark, window, item, "text"))
    prefixes = cut_lineage(rarest_shingles(documents, windows.select("passage").distinct(), shingle, text))
    widths = [r[0] for r in prefixes.select("width").distinct().collect()]
    wanted = build_filter(prefixes)

    def probe(ids: list, texts: list) -> dict[str, object]:
        words, found = _corpus_keys(texts, widths, wanted)
        probes = [
            [
                {"key": key, "start": start, "left": min(start, window - 1), "around": b" ".join(w[max(0, start - window + 1) : start + window]).decode()}
                for _, starts, keys in own
                for start, key in zip(starts.tolist(), keys.view(np.int64).tolist())
            ]
            for w, own in zip(words, found)
        ]
        return {"doc_id": ids, "n_words": [len(w) for w in words], "probes": probes}

    kind = documents.schema[doc_id].dataType.simpleString()
    probed = cut_lineage(map_batches(
        documents.select(doc_id, text_bytes(text)), probe,
        f"doc_id {kind}, n_words long, probes array<struct<key: long, start: int, left: int, around: string>>",
    )).withColumn("row", F.monotonically_increasing_id())
    candidates = probed.select("row", F.col("n_words").alias("text_words"), F.explode("probes").alias("p")).select("row", "text_words", "p.*")
    start = F.col("start") - F.col("offset")
    same = F.array_join(F.slice(F.split("around", " "), F.col("left") - F.col("offset") + 1, F.col("n_words")), " ") == F.col("passage")
    places = (
        candidates.join(prefixes, "key")
        # Positional and length bounds come first: the passage must lie inside the text.
        .where((start >= 0) & (start + F.col("n_words") <= F.col("text_words")))
        .where(same)
        .select("row", start.alias("start"), (start + F.col("n_words")).alias("end"), "passage")
    )
    return probed.select("row", "doc_id", "n_words"), places.join(windows, "passage").select("row", "start", "end", "item")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: [doc_id, n_words, n_hit, items, contaminated].

    ``n_hit`` counts the document's words inside any benchmark passage, each once, and
    ``items`` lists the ids of the items found, sorted as strings.
    """
    texts, hits = find_passages(documents, benchmark, window, doc_id=doc_id, text=text)
    hits = cut_lineage(hits)
    spans = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    covered = F.expr(
        "aggregate(spans, struct(0 AS seen, 0L AS n), (a, s) -> "
        "struct(greatest(a.seen, s.end) AS seen, a.n + greatest(0, s.end - greatest(a.seen, s.start)) AS n), a -> a.n)"
    )
    items = hits.select("row", "item").distinct().groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return (
        texts.join(spans.select("row", covered.alias("n_hit")), "row", "left").join(items, "row", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without benchmark passages, with all their columns.  Rows that share an id are judged one by one."""
    return drop_found(documents, lambda rows: contamination(rows, benchmark, doc_id=ROW, text=text).where("contaminated"), doc_id)
