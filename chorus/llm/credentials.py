"""Find credentials in texts and link their parts.

Some parts give themselves away: a value assigned to a password, an access key id, a long
hexadecimal string.  Others are weak on their own: a user name, a random-looking token, an
address of a service.  A weak part is reported only if a part that complements it stands
within the same scope, a bounded distance in the text.  Everything runs as Spark SQL
expressions; nothing but the parts' positions leaves the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kind, pattern, group whose length counts, least length of it, role, and whether it is weak.
PARTS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, "secret", False),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16, "identifier", False),
    ("hex", r"[0-9a-f]{32,}", 0, 32, "secret", False),
    ("key", r"(?<![A-Za-z0-9/+])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])(?=[A-Za-z/+]*[0-9])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", 0, 40, "secret", True),
    ("user", r"""\b(?i:user(?:name)?|login|client_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 1, 3, "identifier", True),
    ("endpoint", r"""\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 10, "endpoint", True),
]
KINDS = [p[0] for p in PARTS]
ROLES = ["identifier", "secret", "endpoint"]
# Characters between two parts that may belong together.
SCOPE = 200

_MATCH = "array<struct<kind: int, place: int, gap: int, width: int, size: int>>"


def _matches(number: int, text: str) -> Column:
    """Array of [kind, place, gap, width, size]: each match, and the characters since the last one."""
    _, pattern, group, _, _, _ = PARTS[number]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What the pattern splits off are the gaps between matches; regular expressions alone give no positions.
    gaps = F.split(F.col(text), pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    places = F.transform(
        F.arrays_zip(whole.alias("whole"), F.slice(gaps, 1, F.size(whole)).alias("gap"), values.alias("value")),
        lambda m, i: F.struct(
            F.lit(number).alias("kind"), i.alias("place"), F.length(m["gap"]).alias("gap"),
            F.length(m["whole"]).alias("width"), F.length(m["value"]).alias("size"),
        ),
    )
    return F.when(F.col(text).rlike(pattern), places)


def find_credentials(documents: DataFrame, scope: int = SCOPE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: [doc_id, parts], parts as array of [start, kind, end] in text order.

    ``kind`` is the place in ``KINDS``; positions count characters, the end is exclusive.
    Matches of a kind don't overlap, and the leftmost counts.  Null and empty texts have no
    parts.  Documents that repeat an id are searched one by one; other columns are not read.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    found = F.concat(*[F.coalesce(_matches(i, "text"), F.array().cast(_MATCH)) for i in range(len(PARTS))])
    matches = texts.select("row", "doc_id", found.alias("found")).select("row", "doc_id", F.explode_outer("found").alias("m")).select("row", "doc_id", "m.*")
    # One shuffle by document serves all that follows.
    matches = matches.repartition("row")
    upto = Window.partitionBy("row", "kind").orderBy("place")
    start = F.sum(F.col("gap") + F.col("width")).over(upto) - F.col("width")
    least = F.element_at(F.array(*[F.lit(p[3]) for p in PARTS]), F.col("kind") + 1)
    # A match that is too short is no part, but its row stays, so that its document does.
    parts = matches.withColumn("start", start).withColumn("end", F.col("start") + F.col("width")).withColumn(
        "kind", F.when(F.col("size") >= least, F.col("kind"))
    )
    # Joining each part with all others in its scope would square their number; the nearest
    # one of each role on either side decides as well.
    role = F.element_at(F.array(*[F.lit(p[4]) for p in PARTS]), F.col("kind") + 1)
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(1, Window.unboundedFollowing)
    near = {
        r: F.coalesce(F.col("start") - F.max(F.when(role == r, F.col("end"))).over(before) <= scope, F.lit(False))
        | F.coalesce(F.min(F.when(role == r, F.col("start"))).over(after) - F.col("end") <= scope, F.lit(False))
        for r in ROLES
    }
    linked = parts.withColumns({f"near_{r}": c for r, c in near.items()})
    strong = F.element_at(F.array(*[F.lit(not p[5]) for p in PARTS]), F.col("kind") + 1)
    complement = F.when(role == "secret", F.col("near_identifier") | F.col("near_endpoint")).otherwise(F.col("near_secret"))
    reported = F.when(F.col("kind").isNotNull() & (strong | complement), F.struct("start", "kind", "end"))
    return linked.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(reported)).alias("parts")).drop("row")


def spans_text(parts: str, kinds: list[str] = KINDS) -> Column:
    """The parts of the given kinds as text, ``kind:start:end`` joined by commas."""
    chosen = F.filter(parts, lambda p: p["kind"] < len(kinds))
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(chosen, lambda p: F.concat_ws(":", F.element_at(names, p["kind"] + 1), p["start"], p["end"])), ",")
