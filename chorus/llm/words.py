"""Words and word hashes of texts, for functions that run inside Arrow batches.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
Texts arrive as UTF-8 bytes, so one byte table and ``split`` find the words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Rows taken apart at once: texts multiply in size there.
SLICE = 512


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; none for a null or empty text."""
    return text.translate(_WORD_BYTES).split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the murmur finalizer)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, by start; a shorter text has one run, of all its words."""
    n = len(word_hashes)
    width = min(width, n)
    if not n:
        return word_hashes
    out = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        out = out * _MIX + word_hashes[i : n - width + 1 + i]
    return scramble(out)


def text_bytes(column: str = "text") -> Column:
    """The text column as UTF-8 bytes, which Arrow hands to Python without decoding."""
    return F.col(column).cast("string").cast("binary")


def map_batches(df: DataFrame, function: Callable[..., dict[str, object]], schema: str) -> DataFrame:
    """Apply ``function`` to ``SLICE`` rows at a time, their columns given as lists in ``df``'s order.

    It returns a list or array per column of ``schema``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                out = function(*(c.to_pylist() for c in batch.slice(start, SLICE).columns))
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
