import random

from chorus.llm import licenses
from tests.llm.rows import documents, words_of


def test_phrases_agree_with_trying_every_place(spark):
    rng = random.Random(4)
    phrases = {"a b a": "x", "b a": "y", "a": "z", "c c c": "w"}
    templates = {"t": "a b a b a c", "u": "c a b b"}
    texts = [" ".join(rng.choices("AbcD", k=rng.randint(0, 80))) for _ in range(60)] + [None, "", "c " * 50_000]
    for r in licenses.scan_licenses(documents(spark, texts), phrases, templates).collect():
        words = words_of(texts[r.doc_id])
        want = sorted((i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        assert r.n_words == len(words) and sorted((p.start, p.label) for p in r.places) == want


def test_matching_statistics_agree_with_searching_runs():
    rng = random.Random(9)
    templates = {str(i): " ".join(rng.choices("abcd", k=12)) for i in range(4)}
    automaton = licenses.build_automaton({"a": "x"}, templates)
    for _ in range(200):
        words = [w.encode() for w in rng.choices("abcde", k=30)]
        longest, want = 0, []
        for i in range(len(words) + 1):
            # The longest run that ends before i and stands in a template.
            now = next((n for n in range(i, 0, -1) if any(b" ".join(words[i - n : i]) in t.encode() for t in templates.values())), 0)
            if i and now != longest + 1 and longest >= licenses.MIN_MATCH:
                want.append((i - 1 - longest, i - 1))
            longest = now
        if longest >= licenses.MIN_MATCH:
            want.append((len(words) - longest, len(words)))
        found = automaton.read(words)[1]
        assert [m[:2] for m in found] == want
        for start, end, owners in found:
            run = b" ".join(words[start:end]).decode()
            assert owners - {-1} == {i for i, t in enumerate(templates.values()) if run in t}


def test_changed_licences_are_found_whole(spark):
    mit = licenses.TEMPLATES["mit"]
    texts = ["Header. " + mit.replace("hereby", "now") + " trailing words", "ordinary prose that names no terms at all", "All rights reserved."]
    rows = licenses.license_summary(licenses.scan_licenses(documents(spark, texts))).orderBy("doc_id").collect()
    assert [(r.labels, r.base_labels) for r in rows] == [("mit", ""), ("", ""), ("reserved", "reserved")]
    assert 0.8 < rows[0].score < 1 and rows[1].score == 0 and rows[2].score == 1
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_later_sections_and_one_line_notices_are_found(spark):
    texts = {
        "Released under the MIT License.": "mit",
        "// SPDX-License-Identifier: ISC": "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": "mit",
        "You may add Your own copyright statement to Your modifications and may provide additional or different license terms": "apache-2.0",
        # The phrase "general public license" counts wherever it stands.
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "gpl,lgpl",
        "At the end of the day, the terms of the contract and the rest of the work are up to you, as well as the others.": "",
    }
    rows = licenses.license_summary(licenses.scan_licenses(documents(spark, list(texts)))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(texts.values())
    whole = [(label, text) for label, text in licenses.license_texts() if label in ("mit", "bsd", "isc", "mpl-2.0")]
    rows = licenses.license_summary(licenses.scan_licenses(documents(spark, [text for _, text in whole]))).orderBy("doc_id").collect()
    assert all(label in r.labels.split(",") and r.score == 1 for (label, _), r in zip(whole, rows))
    assert [r.labels for r in rows][:3] == ["bsd", "isc", "mit"]
