import re

from chorus.llm import credentials
from tests.llm.rows import documents

# All credentials here are made up for the test.
HEX = "0123456789abcdef" * 2
KEY = "aB3" + "x" * 36 + "Z"
TEXTS = [
    None,
    "",
    f"password = 'hunter2hunter2' and {HEX} then AKIA{'A' * 12}",
    "token:secret:abcdefgh PASSWORD=short api_key=\"a.b-c_d=e/f\" apikey : 12345678",
    f"é\U0001F600 {HEX}{HEX}g{HEX[:31]} AKIAAKIA AKIA{'Z9' * 10}z",
    f"just {KEY} alone",
    f"AKIA{'B' * 16} with {KEY}",
    f"AKIA{'B' * 16} " + "far " * 100 + KEY,
    "see https://db.example.com/x for more",
    "user: alice https://db.example.com/x password=correcthorse",
    "secret=" + "q" * 100_000 + " token=zzzzzzzzz" * 500,
]


def plain_parts(text):
    """The strong kinds, found match by match."""
    found = []
    for kind, pattern, group, least in (
        (0, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        (1, r"AKIA[A-Z0-9]+", 0, 16),
        (2, r"[0-9a-f]+", 0, 32),
    ):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_strong_parts_agree_with_searching_match_by_match(spark):
    rows = {r.doc_id: [tuple(p) for p in r.parts if p.kind < 3] for r in credentials.find_credentials(documents(spark, TEXTS)).collect()}
    assert rows == {i: plain_parts(t) for i, t in enumerate(TEXTS)}


def test_weak_parts_need_a_complement_in_scope(spark):
    found = credentials.find_credentials(documents(spark, TEXTS)).select("doc_id", credentials.spans_text("parts").alias("spans")).collect()
    kinds = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",") if s] for r in found}
    assert kinds[5] == [] and kinds[6] == ["access", "key"] and kinds[7] == ["access"] and kinds[8] == []
    assert kinds[9] == ["user", "endpoint", "assign"]


def test_empty_table_and_repeated_ids(spark):
    assert credentials.find_credentials(documents(spark, [])).count() == 0
    rows = credentials.find_credentials(documents(spark, [(1, TEXTS[2]), (1, TEXTS[2]), (None, "x")])).collect()
    assert sorted(len(r.parts) for r in rows) == [0, 3, 3]
