"""Find near-duplicate texts by weighted MinHash over bags of word shingles.

A text is the multiset of its five-word shingles.  Its signature comes from BagMinHash:
each shingle owns Poisson processes over ranges of weight that double in size, a point of a
process falls on one slot and one weight level, and the earliest point at or below the
shingle's count wins the slot.  Two signatures agree in a slot with the probability of
their weighted Jaccard similarity.  Signatures are cut into bands.  Of the texts that share a
band, the likeliest pairs are compared first, and the multiset overlap of the texts themselves
decides.  Texts that share a band but are still in different classes then go through an
exact join on their rarest shingles, so no pair is lost however many texts are alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.key_filter import keep_possible
from chorus.llm.locators import ROW, drop_found
from chorus.llm.words import hash_words, map_batches, scramble, shingle_hashes, split_words, text_bytes
from chorus.operators.graph import connected_components
from chorus.session import cut_lineage, new_path, stored

SHINGLE, SIMILARITY = 5, 0.8
# A pair at 0.8 shares at least one of 24 bands of 5 slots but for one case in 10,000.
BANDS, BAND_SLOTS = 24, 5
SLOTS = BANDS * BAND_SLOTS
# Signatures of pairs at 0.8 agree in at least this share of slots but for one in 1,000.
LEAST_AGREEMENT = SIMILARITY - 0.12
# Texts of a bucket compared at once, and how many of them are compared with the next ones too.
BLOCK, OVERLAP = 256, 32
# Slots of the table that tells rare shingles from common ones.
COUNT_SLOTS = 1 << 20


def bag_min_hash(shingles: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """Signature of a multiset of hashed shingles: a hash of the earliest point per slot."""
    items, counts = np.unique(shingles, return_counts=True)
    seeds, rates, lows, tops = [items], [np.ones(len(items))], [np.zeros(len(items))], [counts]
    # Weight ranges (0,1], (1,2], (2,4], (4,8] ... as far as a count reaches into them.
    low = 1
    while (deep := counts > low).any():
        seeds.append(scramble(items[deep] + np.uint64(low)))
        rates.append(np.full(deep.sum(), float(low)))
        lows.append(np.full(deep.sum(), float(low)))
        tops.append(counts[deep])
        low *= 2
    seed, rate, low_end, top = map(np.concatenate, (seeds, rates, lows, tops))
    # By this time every slot probably has a point; otherwise look twice as far.
    until = slots * (np.log(slots) + 2) / len(shingles)
    while True:
        earliest = np.full(slots, np.inf)
        np.minimum.at(earliest, *_points(seed, rate, low_end, top, until, slots))
        if earliest.max() <= until:
            # Single precision hides differences in the last digits between processors.
            return scramble(earliest.astype(np.float32).view(np.uint32).astype(np.uint64))
        until *= 2


def _points(seed: np.ndarray, rate: np.ndarray, low: np.ndarray, top: np.ndarray, until: float, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot and time of all points up to time ``until`` on levels up to ``top``."""
    clock, number, found = np.zeros(len(seed)), 0, []
    while len(seed):
        # As many points at once as most processes need, so that few passes follow.
        expected = until * rate.min()
        block = int(np.clip(expected + 2 * expected**0.5, 1, 4096 // len(seed) + 1))
        step = np.arange(number + 1, number + block + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        point = scramble(seed[:, None] + step)
        # The upper 40 bits give the time, the lower 24 the slot.
        times = clock[:, None] - np.cumsum(np.log(((point >> np.uint64(24)) + 0.5) / 2.0**40), axis=1) / rate[:, None]
        row, column = np.nonzero(times <= until)
        hit, time = point[row, column], times[row, column]
        deep = np.flatnonzero(low[row] > 0)
        if len(deep):
            # A range that starts at s has size s: a point lies on one of the levels s+1 to 2s.
            start = low[row[deep]]
            level = start + np.floor((scramble(hit[deep]) >> np.uint64(32)) * start / 2.0**32) + 1
            good = np.ones(len(hit), bool)
            good[deep] = level <= top[row[deep]]
            hit, time = hit[good], time[good]
        found.append(((hit & np.uint64(0xFFFFFF)) % np.uint64(slots), time))
        going = times[:, -1] <= until
        number += block
        seed, rate, low, top, clock = seed[going], rate[going], low[going], top[going], times[going, -1]
    slot, time = map(np.concatenate, zip(*found))
    return slot.astype(np.int64), time


def band_keys(bands: np.ndarray) -> list[int]:
    """One key per band; equal slots in different bands give different keys."""
    key = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        key = scramble(key ^ column)
    return key.view(np.int64).tolist()


def bag_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets of hashed shingles."""
    both = np.sort(np.concatenate([np.unique(a), np.unique(b)]))
    common = both[1:][both[1:] == both[:-1]]
    if not len(common):
        return 0.0
    a, b = np.sort(a), np.sort(b)
    n_a = np.searchsorted(a, common, "right") - np.searchsorted(a, common)
    n_b = np.searchsorted(b, common, "right") - np.searchsorted(b, common)
    shared = int(np.minimum(n_a, n_b).sum())
    return shared / (len(a) + len(b) - shared)


def strongest_links(marks: np.ndarray, floor: float = LEAST_AGREEMENT, forests: int = 3) -> list[tuple[int, int]]:
    """Pairs of rows of ``marks`` that agree best: several spanning forests without common pairs.

    Every way to part the rows keeps its best ``forests`` pairs at least, so rows stay linked
    when the comparison of texts rejects some pairs, with a number of pairs linear in the rows.
    """
    n = len(marks)
    agree = np.stack([(marks == m).mean(axis=1) for m in marks])
    np.fill_diagonal(agree, -1)
    pairs = []
    for _ in range(forests if n > 2 else 1):
        # Prim's algorithm on the agreements that are left.
        best, via, left = agree[0].copy(), np.zeros(n, np.int64), np.ones(n, bool)
        best[0], left[0] = -2, False
        own = []
        for _ in range(n - 1):
            i = int(best.argmax())
            if best[i] >= floor:
                own.append((int(via[i]), i))
            best[i], left[i] = -2, False
            closer = (agree[i] > best) & left
            best[closer], via[closer] = agree[i][closer], i
        for i, j in own:
            agree[i, j] = agree[j, i] = -1
        pairs += own
    return pairs


def _link_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours that share a band; rows arrive sorted by band key."""
    key, rows, marks = None, [], []

    def link() -> pa.RecordBatch:
        pairs = strongest_links(np.frombuffer(b"".join(marks), np.uint8).reshape(len(rows), -1)) if len(rows) > 1 else []
        a, b = ([rows[p[i]] for p in pairs] for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(map(min, a, b), pa.int64()), pa.array(map(max, a, b), pa.int64())], ["a", "b"])

    for batch in batches:
        done = []
        for k, row, mark in zip(*(c.to_pylist() for c in batch.columns)):
            if k != key or len(rows) == BLOCK:
                done.append(link())
                keep = -OVERLAP if k == key else len(rows)
                key, rows, marks = k, rows[keep:], marks[keep:]
            rows.append(row)
            marks.append(mark)
        yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
    yield link()


def numbered_shingles(shingles: np.ndarray) -> np.ndarray:
    """The multiset as a set: the second, third ... occurrence of a shingle gets a hash of its own."""
    ordered = np.sort(shingles)
    first = np.searchsorted(ordered, ordered)
    return scramble(ordered + scramble((np.arange(len(ordered)) - first).astype(np.uint64)))


def rare_shingle_pairs(texts: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """Pairs [a, b] of rows in different components that may reach ``similarity``; none that does is missing.

    ``texts`` has [row, component, words].  All texts order their shingles alike, rare ones
    first.  If two texts are similar enough, what follows the first shingle they share must be
    long enough in both, so that shingle is an early one, and common passages stay out of the join.
    """

    def shingles(words: bytes) -> np.ndarray:
        return numbered_shingles(shingle_hashes(hash_words(words.split(b" ")), shingle))

    def count(words: list) -> dict[str, object]:
        found = np.concatenate([shingles(w) for w in words]) if words else np.empty(0, np.uint64)
        slots, n = np.unique(found % np.uint64(COUNT_SLOTS), return_counts=True)
        return {"slot": slots.astype(np.int64), "n": n}

    counted = map_batches(texts.select("words"), count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(COUNT_SLOTS, np.int64)
    table[counted["slot"].to_numpy()] = counted["n"].to_numpy()

    def early(rows: list, components: list, words: list) -> dict[str, object]:
        parts: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 5]
        for row, component, content in zip(rows, components, words):
            found = shingles(content)
            n = table[found % np.uint64(COUNT_SLOTS)]
            order = np.lexsort((found, n))[: int(len(found) * (1 - similarity) + 1e-6) + 1]
            # A shingle counted once stands in no other text.
            place = np.flatnonzero(n[order] > 1)
            same = np.ones(len(place), np.int64)
            parts.append((same * row, same * component, found[order[place]].view(np.int64), place, same * len(found)))
        return dict(zip(("row", "component", "token", "place", "size"), map(np.concatenate, zip(*parts))))

    tokens = stored(map_batches(texts.select("row", "component", "words"), early, "row long, component long, token long, place long, size long"))
    # Shingles two texts must share at least, for the sum of their sizes; the margin covers rounding.
    share = similarity / (1 + similarity)
    short = tokens.where(F.col("size") - F.col("place") >= 2 * share * F.col("size") - 1e-6)
    need = f"{share!r} * (x.size + y.size) - 1e-6"
    return short.alias("x").join(
        tokens.alias("y"),
        F.expr(
            "x.token = y.token AND x.component != y.component AND (x.size < y.size OR x.size = y.size AND x.row < y.row) "
            f"AND x.size - x.place >= {need} AND y.size - y.place >= {need}"
        ),
    ).select(F.col("x.row").alias("a"), F.col("y.row").alias("b")).distinct()


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: [doc_id, class_id, class_size, kept].

    Texts linked by a similarity of at least ``similarity``, directly or through others,
    form a class, named by its smallest id; that document is kept.  Texts with the same words
    are one text here and are compared once.  A text shorter than a shingle is one shingle.
    Null and empty texts have no shingles: each is a class of its own.  Ids must be unique; a
    null id is kept as a class of its own name.
    """
    spark = documents.sparkSession

    def sign(ids: list, texts: list) -> dict[str, object]:
        out: dict[str, list] = {"doc_id": ids, "words": [], "same": [], "marks": [], "bands": []}
        for content in texts:
            words = split_words(content)
            plain = b" ".join(words)
            out["words"].append(plain)
            out["same"].append(xxhash.xxh3_128_digest(plain) if words else None)
            signature = bag_min_hash(shingle_hashes(hash_words(words), shingle)) if words else np.empty(0, np.uint64)
            out["marks"].append(signature.astype(np.uint8).tobytes())
            out["bands"].append(band_keys(signature.reshape(-1, BAND_SLOTS)))
        return out

    kind = documents.schema[doc_id].dataType.simpleString()
    path = new_path(spark, "near-dedup")
    map_batches(
        documents.select(doc_id, text_bytes(text)), sign, f"doc_id {kind}, words binary, same binary, marks binary, bands array<long>"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/signed")
    signed = spark.read.parquet(f"{path}/signed")
    # Copies have one signature: the first row of each distinct text stands for all.
    texts = signed.where("same IS NOT NULL").groupBy("same").agg(
        F.min(F.struct("row", "marks", "bands")).alias("first"), F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies")
    )
    texts.select("same", "first.*", "least", "copies").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    keys = texts.select("row", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    # Marks start behind the shared band, so each band sorts a large bucket by other slots:
    # partners that one order parts are next to each other in most of the others.
    behind = f"(band + 1) * {BAND_SLOTS}"
    turned = F.expr(f"concat(substring(marks, {behind} + 1), substring(marks, 1, {behind}))").alias("marks")
    keys.join(shared, "key").join(texts.select("row", "marks"), "row").select("key", "row", turned).write.parquet(f"{path}/buckets")
    # Range partitions may cut a bucket, so a very common band is spread over many tasks;
    # sorting by signature puts the likeliest partners next to each other.
    buckets = spark.read.parquet(f"{path}/buckets").repartitionByRange("key", "marks", "row").sortWithinPartitions("key", "marks", "row")
    pairs = cut_lineage(buckets.mapInArrow(_link_buckets, "a long, b long").distinct())

    def verify(a: list, b: list, first: list, second: list) -> dict[str, object]:
        good = [
            bag_similarity(*(shingle_hashes(hash_words(t.split(b" ")), shingle) for t in both)) >= similarity for both in zip(first, second)
        ]
        return {"sender": [x for x, g in zip(a, good) if g], "receiver": [x for x, g in zip(b, good) if g]}

    words = signed.select("row", "words")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs whose texts are similar enough, as [sender, receiver]."""
        needed = keep_possible(words, pairs.select(F.explode(F.array("a", "b")).alias("row")), "row")
        compared = (
            pairs.join(needed.select(F.col("row").alias("a"), F.col("words").alias("first")), "a")
            .join(needed.select(F.col("row").alias("b"), F.col("words").alias("second")), "b")
            .select("a", "b", "first", "second")
        )
        return cut_lineage(map_batches(compared, verify, "sender long, receiver long"))

    def joined(rows: DataFrame, links: DataFrame, name: str) -> DataFrame:
        """``rows`` with the component that ``links`` give to column ``name``, or else its own value."""
        found = connected_components(links).select(F.col("username").alias(name), F.col("component").alias("_joined"))
        return rows.join(found, name, "left").withColumn("component", F.coalesce("_joined", name)).drop("_joined")

    groups = stored(joined(texts.select("row"), verified(pairs), "row"))
    # Texts in a band with members of several components may have links not yet compared.
    parted = spark.read.parquet(f"{path}/buckets").select("key", "row").join(groups, "row")
    mixed = parted.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    open_rows = stored(keep_possible(parted, stored(mixed), "key").select("row", "component").distinct())
    candidates = cut_lineage(rare_shingle_pairs(open_rows.join(keep_possible(words, open_rows, "row"), "row"), similarity, shingle))
    links = verified(candidates)
    ends = [groups.select(F.col("row").alias(c), F.col("component").alias(f"of_{c}")) for c in ("sender", "receiver")]
    between = links.join(ends[0], "sender").join(ends[1], "receiver").select(F.col("of_sender").alias("sender"), F.col("of_receiver").alias("receiver"))
    if not links.isEmpty():
        groups = joined(groups, cut_lineage(between), "component")
    named = texts.select("same", "row", "least", "copies").join(groups, "row")
    # Cut off, so the join below deals both sides anew and a very large class can be split.
    classes = cut_lineage(named.groupBy("component").agg(F.min("least").alias("class_id"), F.sum("copies").alias("class_size")))
    named = named.select("same", "component").join(classes, "component").select("same", "class_id", "class_size")
    return signed.select("doc_id", "same").join(named, "same", "left").select(
        "doc_id", F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("same").isNull() | F.col("doc_id").isNull() | (F.col("doc_id") == F.col("class_id"))).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, with all its columns; also of rows that repeat an id or have none."""
    return drop_found(documents, lambda rows: near_duplicates(rows, doc_id=ROW, text=text).where("NOT kept"), doc_id)
