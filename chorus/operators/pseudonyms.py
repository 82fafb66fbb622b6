"""Copies of log and directory that hide who is who but keep who wrote to whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A username inside a text, in any case.
MENTION = "(?i)user_[0-9]+"
_BLOCK = 64


def pseudonym(name: Column, secret: str) -> Column:
    """``p_`` and the keyed hash (HMAC-SHA-256) of the exact name; null stays null.

    Without the secret nobody can test a guess at a name.  It depends on nothing but name and
    secret, so no list of names is needed and later copies agree with earlier ones.
    """
    if len(secret.encode()) < 16 or len(secret.encode()) > _BLOCK:
        raise ValueError("the secret must have 16 to 64 bytes")
    key = secret.encode().ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, name.cast("binary")), 256))
    return F.concat(F.lit("p_"), F.sha2(F.concat(outer, digest), 256))


def hide_mentions(text: Column, secret: str) -> Column:
    """``text`` with each ``user_<digits>`` in it replaced by the pseudonym of exactly these characters."""
    around, names = F.split(text, MENTION, -1), F.regexp_extract_all(text, F.lit(f"({MENTION})"), F.lit(1))
    return F.array_join(F.zip_with(around, names, lambda before, name: F.concat(before, F.coalesce(pseudonym(name, secret), F.lit("")))), "")


def pseudonymize_log(log: DataFrame, secret: str) -> DataFrame:
    """The log with pseudonyms as sender, receiver and in messages; everything else stays."""
    return log.withColumns({
        "sender": pseudonym(F.col("sender"), secret), "receiver": pseudonym(F.col("receiver"), secret), "message": hide_mentions(F.col("message"), secret),
    })


def pseudonymize_directory(directory: DataFrame, secret: str) -> DataFrame:
    """The directory with the same pseudonyms as the log."""
    return directory.withColumn("username", pseudonym(F.col("username"), secret))
