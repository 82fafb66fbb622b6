"""Small document tables for the tests, with columns that operators must leave alone."""

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key long, size string, digest string"


def documents(spark, texts, sources=None):
    """One row per text; ids count from 0 unless a text is given as (id, text)."""
    rows = []
    for i, t in enumerate(texts):
        doc_id, text = t if isinstance(t, tuple) else (i, t)
        source = sources[i] if sources else f"s{i % 3}"
        rows.append((doc_id, text, "en", source, None if text is None else len(text), "r", -1, "x", None))
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    """Words as the operators define them: runs of letters a-z, digits and non-ASCII characters."""
    plain = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
