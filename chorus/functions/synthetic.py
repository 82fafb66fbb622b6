"""Column expressions for repeatable synthetic data.

Every random draw is a seeded hash of (seed, tag, row id[, position]), so a
generated table does not depend on partitioning or on the order tasks run in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chorus.functions._cols import col

# Characters of generated message texts, in the generator's order:
# a-z, A-Z, space, '.', '?', '!', 0-9 (66 characters).
TEXT_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ .?!0123456789"
# Longest generated message text, in characters.
MAX_TEXT_LENGTH = 25
# First day of generated logs and how many messages share a day.
START_DATE = "2021-01-25"
MESSAGES_PER_DAY = 10


def seeded_hash(seed: int, tag: str, *parts) -> Column:
    """A non-negative 32-bit value from the first 8 hex digits of md5('seed:tag:part...')."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def prefixed_label(prefix: str, n) -> Column:
    """``prefix`` followed by the number, unpadded: user_7, group_12."""
    return F.concat(F.lit(prefix), col(n).cast("string"))


def random_int(n: int, seed: int, tag: str, row_id) -> Column:
    """A draw from 1..n."""
    return F.pmod(seeded_hash(seed, tag, row_id), F.lit(n)) + 1


def date_from_sequence(i, start: str = START_DATE, per_day: int = MESSAGES_PER_DAY) -> Column:
    """``start`` plus floor(i / per_day) days, as yyyy-MM-dd text."""
    offset = F.floor(col(i) / F.lit(per_day)).cast("int")
    return F.date_format(F.date_add(F.lit(start).cast("date"), offset), "yyyy-MM-dd")


def random_text(seed: int, row_id) -> Column:
    """1 to 25 characters drawn with replacement from ``TEXT_ALPHABET``."""
    length = random_int(MAX_TEXT_LENGTH, seed, "len", row_id)
    alphabet = F.lit(TEXT_ALPHABET)

    def pick(pos: Column) -> Column:
        return F.substr(alphabet, F.pmod(seeded_hash(seed, "chr", row_id, pos), F.lit(len(TEXT_ALPHABET))) + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(1), length.cast("int")), pick), "")
