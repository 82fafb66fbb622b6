import random

import pytest

from chorus.llm import decontamination
from chorus.llm.words import split_words
from tests.llm.rows import documents, words_of


def expected(texts, items, window):
    out = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            for i in range(max(1, len(own) - window + 1) if own else 0):
                run = own[i : i + window]
                for j in range(len(words) - len(run) + 1):
                    if words[j : j + len(run)] == run:
                        hit.update(range(j, j + len(run)))
                        found.add(str(item))
        out.append((len(words), len(hit), sorted(found), bool(hit)))
    return out


def test_agrees_with_comparing_every_run_with_every_place(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "c", "Über", "d9", "e", "ß", "of"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 5, 6, 9])))) for i in range(12)]
    items += [(90, None), (91, ""), (92, "..."), (11, items[3][1]), (7, items[7][1].upper())]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(40)]
    texts += [None, "", " .,;", texts[0], items[5][1], "x, " * 5000 + items[6][1] + "; " + items[6][1].title()]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, row int")
    found = decontamination.contamination(documents(spark, texts), benchmark, window=5).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in found] == expected(texts, items, 5)


def test_empty_tables_and_repeated_rows(spark):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert decontamination.contamination(documents(spark, []), benchmark).count() == 0
    rows = decontamination.contamination(documents(spark, [(5, "one two three four"), (5, "one two three"), (None, "x")]), benchmark.limit(0)).collect()
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in rows) == [(1, 0, []), (3, 0, []), (4, 0, [])]
    rows = decontamination.contamination(documents(spark, [(5, "one two three four"), (5, "one two"), (None, "One: two! three")]), benchmark).collect()
    assert sorted((r.n_words, r.n_hit) for r in rows) == [(2, 0), (3, 3), (4, 3)]


@pytest.mark.parametrize("text", ["", "Ünï CODE1 a_b\x7f\x00c", "tab\tLINE\nz y", "{A}~`b`"])
def test_words(text):
    assert [w.decode() for w in split_words(text.encode())] == words_of(text)
