import hashlib

from chorus.llm import queries
from tests.llm.rows import documents
from tests.llm.test_credentials import TEXTS, plain_parts


def stored_tables(folder, **tables):
    """A folder of Parquet tables with the given contents."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_secrets_agree_with_searching_match_by_match(spark, tmp_path):
    # Made-up credentials; the only match of the last text is too short.
    texts = [*TEXTS, "AKIA" + "C" * 20, "password=short"]
    folder = stored_tables(tmp_path, documents=documents(spark, texts))
    rows = {r.doc_id: r for r in queries.find_secrets(spark, folder).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        parts = plain_parts(text)
        spans = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in parts]
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(p[1] == k for p in parts) for k in range(3)]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(rows[i].spans.split(",")) or not spans
    assert rows[len(texts) - 1].spans == ""
