"""Score the quality of texts with a small convolutional network over their bytes.

Learned filters of a few bytes slide over overlapping chunks that together cover the whole
text.  Each chunk keeps every filter's strongest response; the mean and the maximum of these
over the chunks go through one logistic unit.  Everything is numpy, in training and scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.words import map_batches, text_bytes

# Bytes under a filter, filters, and bytes per chunk; a chunk shares WIDTH - 1 bytes with the next.
WIDTH, FILTERS, CHUNK = 5, 12, 512
# Labelled rows the network is fitted on, at most about so many, and passes over them.
TRAINING_ROWS, PASSES = 2_000, 8
# Bytes of the longest text the network is fitted on, which bounds what the fit holds in memory.
LONGEST = 250_000


@dataclass
class ByteNetwork:
    """``filters[place, byte]`` holds each filter's weight for a byte at a place under it."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float

    def pool(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response per chunk and filter, and where in the padded text it starts."""
        data = np.frombuffer(text + b"\0" * WIDTH, np.uint8)
        places = len(data) - WIDTH + 1
        starts = np.arange(0, places, CHUNK)
        pooled, where = [], []
        # A run of chunks at a time keeps memory bounded for long texts.
        for first in range(0, places, 64 * CHUNK):
            last = min(places, first + 64 * CHUNK)
            response = self.filters[0].take(data[first:last], axis=0)
            for place in range(1, WIDTH):
                response += self.filters[place].take(data[first + place : last + place], axis=0)
            for start in range(0, last - first, CHUNK):
                best = response[start : start + CHUNK].argmax(axis=0)
                where.append(best + first + start)
                pooled.append(response[best + start, np.arange(FILTERS)])
        assert len(pooled) == len(starts)
        return np.maximum(np.stack(pooled) + self.bias, 0), np.stack(where)

    def combine(self, pooled: np.ndarray) -> np.ndarray:
        return np.concatenate([pooled.mean(axis=0), pooled.max(axis=0)])

    def score(self, text: bytes | None) -> float:
        """The chance of good quality; an empty text is scored like any other."""
        z = float(self.combine(self.pool(text or b"")[0]) @ self.output) + self.offset
        return 1 / (1 + float(np.exp(-np.clip(z, -50, 50))))


def train(texts: list[bytes], labels: list[int], passes: int = PASSES, seed: int = 5, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
    """Fit by back-propagation (Adam); only the bytes under the strongest responses get a gradient."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), 0.0,
    )
    state = [[np.zeros_like(a), np.zeros_like(a)] for a in (net.filters, net.bias, net.output, np.zeros(1))]
    step, columns = 0, np.arange(FILTERS)
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for begin in range(0, len(texts), batch):
            slopes = [np.zeros_like(s[0]) for s in state]
            chosen = order[begin : begin + batch]
            for i in chosen:
                pooled, where = net.pool(texts[i])
                joint = net.combine(pooled)
                error = 1 / (1 + np.exp(-np.clip(joint @ net.output + net.offset, -50, 50))) - labels[i]
                slopes[2] += error * joint
                slopes[3] += error
                back = np.repeat(error * net.output[None, :FILTERS] / len(pooled), len(pooled), axis=0)
                back[pooled.argmax(axis=0), columns] += error * net.output[FILTERS:]
                back *= pooled > 0
                slopes[1] += back.sum(axis=0)
                data = np.frombuffer(texts[i] + b"\0" * WIDTH, np.uint8)
                for place in range(WIDTH):
                    np.add.at(slopes[0][place], (data[where + place], np.broadcast_to(columns, where.shape)), back)
            step += 1
            moves = []
            for (mean, square), slope in zip(state, slopes):
                slope = slope / len(chosen)
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                moves.append(rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7))
            net.filters -= moves[0]
            net.bias -= moves[1]
            net.output -= moves[2]
            net.offset -= float(moves[3][0])
    return net


def fit_quality(
    documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    longest: int = LONGEST,
) -> ByteNetwork:
    """Fit on about ``rows`` labelled documents at most, half of each label as far as there are so many.

    Rows are chosen by a hash of their id.  Rows without a label and texts of more than
    ``longest`` bytes are left out, repeated rows count as often as they occur, and further
    columns play no part, whatever their names.
    """
    labels = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).dropna()
    counts = {r["_label"]: r["count"] for r in labels.groupBy("_label").count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col("_label") == value, min(1.0, rows / len(counts) / n)).otherwise(share)
    chosen = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < share * 1_000_003)
    # At most about ``rows`` short rows, so the broadcast has a fixed bound.
    texts = documents.select(F.col(doc_id).alias("_id"), text_bytes(text).alias("text"))
    sample = texts.join(F.broadcast(chosen), "_id").where(F.coalesce(F.length("text"), F.lit(0)) <= longest).select("_id", "_label", "text")
    table = sample.toArrow().sort_by("_id").to_pydict()
    return train([t or b"" for t in table["text"]], table["_label"])


def score_quality(documents: DataFrame, network: ByteNetwork, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: [doc_id, score], the chance of good quality; a null text counts as empty.

    Repeated rows give repeated rows, and further columns are left out.
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    return map_batches(
        documents.select(doc_id, text_bytes(text)), lambda ids, texts: {"doc_id": ids, "score": [network.score(t) for t in texts]},
        f"doc_id {kind}, score double",
    )
