import re
from collections import defaultdict

from pyspark.sql import functions as F

from chorus.llm import exact_dedup
from chorus.session import new_path
from tests.llm.rows import documents

TEXTS = ["a  b", "a\tb", "", None, "a b", " a b", "x" * 200_000, "x" * 200_000, "a b", "c", "A b", "a \r\n b"]


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    return {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}


def test_agrees_with_grouping_by_text(spark):
    found = exact_dedup.exact_duplicates(documents(spark, TEXTS)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected(TEXTS)


def test_texts_that_share_a_digest_stay_apart(spark):
    found = exact_dedup.exact_duplicates(documents(spark, TEXTS), digest=lambda c: (F.length(c) % 2).cast("string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected(TEXTS)


def test_one_row_stays_when_ids_repeat_or_are_null(spark):
    found = exact_dedup.exact_duplicates(documents(spark, [(3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")])).collect()
    assert sorted((r.keep_id or -1, r.group_size) for r in found if r.kept) == [(-1, 2), (3, 3)]
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0


def test_state_goes_on_with_new_files(spark):
    base = new_path(spark, "state-test")
    rows = "doc_id long, digest string, row string"
    spark.createDataFrame([(4, "p", "r4"), (5, "q", "r5")], rows).write.parquet(f"{base}/in")
    first = exact_dedup.run_keyed_state(spark, f"{base}/in", f"{base}/state", f"{base}/out").collect()
    assert {r.digest: (r.keep.doc_id, r.copies) for r in first} == {"p": (4, 1), "q": (5, 1)}
    spark.createDataFrame([(2, "p", "r2"), (9, "p", "r9")], rows).write.mode("append").parquet(f"{base}/in")
    second = exact_dedup.run_keyed_state(spark, f"{base}/in", f"{base}/state", f"{base}/out").collect()
    assert {r.digest: (r.keep.doc_id, r.copies) for r in second} == {"p": (2, 3), "q": (5, 1)}


def test_dropping_keeps_columns(spark):
    docs = documents(spark, TEXTS)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, v in expected(TEXTS).items() if v[2]}
    repeated = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c"), (None, None)])
    kept = exact_dedup.drop_exact_duplicates(repeated).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in kept) == [(-1, ""), (-1, "c"), (1, "a"), (1, "b")]
