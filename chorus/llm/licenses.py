"""Find licence texts with a generalised suffix automaton.

The automaton holds every run of words of all templates.  Reading a text word by word gives
its matching statistics: how many of the last words form a run of some template.  Long
matches of one template that follow each other closely are chained into a span, so a
licence is found although some of its words were changed.  Short phrases are templates
too; every place where one stands whole is reported.  A second automaton holds whole
licence texts and the names that one-line notices use.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.words import map_batches, split_words, text_bytes

# Phrases that name a licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening or defining sentences of common licences.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files, to deal in the Software without restriction",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}

# Names of licences as one-line notices and SPDX lines write them.
NAMES = {
    "apache-2.0": ["Apache License", "Apache 2.0", "Apache License 2.0"],
    "mit": ["MIT License", "MIT licensed", "Apache-2.0 OR MIT", "SPDX-License-Identifier: MIT"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "SPDX-License-Identifier: BSD"],
    "isc": ["ISC License", "ISC licensed", "SPDX-License-Identifier: ISC"],
    "gpl": ["GNU GPL", "SPDX-License-Identifier: GPL"],
    "lgpl": ["Lesser General Public License", "Library General Public License", "GNU LGPL", "SPDX-License-Identifier: LGPL"],
    "mpl-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "MPL-2.0"],
    "cc-by": ["Creative Commons Attribution 4.0", "SPDX-License-Identifier: CC-BY-4.0"],
}

# Words of a match that count, words between two matches of a span, and words of a span.
MIN_MATCH, MAX_GAP, MIN_SPAN = 3, 4, 6
# The same for whole licence texts, which also hold many common turns of phrase.
TEXT_MATCH, TEXT_SPAN = 5, 12


@dataclass
class LicenseAutomaton:
    """Suffix automaton over the words of several texts; state 0 is the empty run."""

    step: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    owners: list[set[int]] = field(default_factory=lambda: [set()])
    phrases: list[list[tuple[int, int]]] = field(default_factory=list)

    def _state(self, step: dict[bytes, int], link: int, length: int, owners: set[int]) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.owners.append(owners)
        return len(self.step) - 1

    def _split(self, at: int, word: bytes) -> int:
        """The state whose longest run is that of ``at`` plus ``word``, parted from longer runs if needed."""
        old = self.step[at][word]
        if self.length[old] == self.length[at] + 1:
            return old
        new = self._state(dict(self.step[old]), self.link[old], self.length[at] + 1, set(self.owners[old]))
        self.link[old] = new
        while at >= 0 and self.step[at].get(word) == old:
            self.step[at][word] = new
            at = self.link[at]
        return new

    def add(self, words: list[bytes], owner: int) -> None:
        """Add all runs of ``words`` as runs of text ``owner``."""
        last = 0
        for word in words:
            if word in self.step[last]:
                last = self._split(last, word)
            else:
                at, last = last, self._state({}, 0, self.length[last] + 1, set())
                while at >= 0 and word not in self.step[at]:
                    self.step[at][word] = last
                    at = self.link[at]
                if at >= 0:
                    self.link[last] = self._split(at, word)
            state = last
            while state > 0 and owner not in self.owners[state]:
                self.owners[state].add(owner)
                state = self.link[state]

    def mark(self, phrases: list[list[bytes]]) -> None:
        """Note for each state which of the phrases, added before, its runs may end with."""
        ends: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(phrases):
            state = 0
            for word in words:
                state = self.step[state][word]
            ends.setdefault(state, []).append((number, len(words)))
        for state in range(len(self.step)):
            own, at = [], state
            while at > 0:
                own += ends.get(at, [])
                at = self.link[at]
            self.phrases.append(own)

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, set[int]]]]:
        """Phrases as (start, phrase), and matches that can't be extended as (start, end, owners)."""
        places, matches, state, length = [], [], 0, 0
        step, link, known = self.step, self.link, self.step[0]
        for i, word in enumerate(words):
            if word not in known:
                if length >= MIN_MATCH:
                    matches.append((i - length, i, self.owners[state]))
                state = length = 0
                continue
            if word not in step[state]:
                if length >= MIN_MATCH:
                    matches.append((i - length, i, self.owners[state]))
                while word not in step[state]:
                    state = link[state]
                length = self.length[state]
            state = step[state][word]
            length += 1
            for phrase, size in self.phrases[state]:
                if size <= length:
                    places.append((i + 1 - size, phrase))
        if length >= MIN_MATCH:
            matches.append((len(words) - length, len(words), self.owners[state]))
        return places, matches


def build_automaton(phrases: dict[str, str], templates: dict[str, str]) -> LicenseAutomaton:
    """Automaton of the templates, numbered in order, and of the phrases, which own no spans."""
    automaton = LicenseAutomaton()
    for number, template in enumerate(templates.values()):
        automaton.add(split_words(template.encode()), number)
    parts = [split_words(p.encode()) for p in phrases]
    for words in parts:
        automaton.add(words, -1)
    automaton.mark(parts)
    return automaton


def license_texts() -> list[tuple[str, str]]:
    """(label, text) of each whole licence text; a file's name is the label and, after ``_``, a version."""
    found = sorted((f for f in files("chorus.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt").partition("_")[0], f.read_text(encoding="utf-8")) for f in found]


def best_spans(spans: list[tuple[int, int, str, float, float]]) -> list[tuple[int, int, str, float]]:
    """Spans (start, end, label, share) without those that lie mostly in a span of another licence with more words covered.

    Licences share passages; the one that explains more of the text is meant.
    """
    spans, beaten = sorted(set(spans)), set()
    for i, (_, end, label, _, covered) in enumerate(spans):
        for j in range(i + 1, len(spans)):
            start, other_end, other, _, other_covered = spans[j]
            if start >= end:
                break
            common = min(end, other_end) - start
            if label != other and covered > other_covered and 2 * common > other_end - start:
                beaten.add(j)
            elif label != other and covered < other_covered and 2 * common > end - spans[i][0]:
                beaten.add(i)
    return [s[:4] for i, s in enumerate(spans) if i not in beaten]


def chain_matches(matches: list[tuple[int, int, set[int]]], sizes: list[int], min_span: int = MIN_SPAN) -> list[tuple[int, int, int, float]]:
    """Spans (start, end, template, share of its words covered) of matches at most ``MAX_GAP`` words apart."""
    spans, open_spans = [], {}

    def close(template: int) -> None:
        start, end, covered = open_spans.pop(template)
        if covered >= min(min_span, sizes[template]):
            spans.append((start, end, template, min(1.0, covered / sizes[template])))

    for start, end, owners in matches:
        for template in [t for t, s in open_spans.items() if start - s[1] > MAX_GAP]:
            close(template)
        for template in owners - {-1}:
            first, last, covered = open_spans.get(template, (start, start, 0))
            open_spans[template] = (first, max(last, end), covered + end - max(start, last))
    for template in list(open_spans):
        close(template)
    return sorted(spans)


def scan_licenses(
    documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per document: [doc_id, n_words, places, spans].

    ``places`` lists each phrase found as [start, label], ``spans`` the template spans as
    [start, end, label, share], by start; positions count words from 0, ends are exclusive,
    and ``share`` is the covered part of the template.  Whole licence texts and licence names
    are templates too, in addition to ``templates``.  Null and empty texts have neither.
    Repeated rows give repeated rows, and further columns are left out.
    """
    automaton = build_automaton(phrases, templates)
    labels, names = list(phrases.values()), list(templates)
    sizes = [len(split_words(t.encode())) for t in templates.values()]
    whole = license_texts()
    whole_sizes = [len(split_words(t.encode())) for _, t in whole]
    known = {name: label for label, own in NAMES.items() for name in own}
    whole_automaton = build_automaton(known, {str(i): t for i, (_, t) in enumerate(whole)})
    known_labels, known_sizes = list(known.values()), [len(split_words(n.encode())) for n in known]

    def find_spans(words: list[bytes], matches: list[tuple[int, int, set[int]]]) -> list[tuple[int, int, str, float]]:
        spans = [(s, e, names[t], c, c * sizes[t]) for s, e, t, c in chain_matches(matches, sizes)]
        named, quoted = whole_automaton.read(words)
        quoted = [m for m in quoted if m[1] - m[0] >= TEXT_MATCH]
        spans += [(s, e, whole[t][0], c, c * whole_sizes[t]) for s, e, t, c in chain_matches(quoted, whole_sizes, TEXT_SPAN)]
        # A name counts for itself, also inside the text of another licence.
        return sorted(best_spans(spans) + [(s, s + known_sizes[n], known_labels[n], 1.0) for s, n in named])

    def scan(ids: list, texts: list) -> dict[str, object]:
        out: dict[str, list] = {"doc_id": ids, "n_words": [], "places": [], "spans": []}
        for content in texts:
            words = split_words(content)
            places, matches = automaton.read(words)
            out["n_words"].append(len(words))
            out["places"].append([{"start": s, "label": labels[p]} for s, p in sorted(places)])
            out["spans"].append([dict(zip(("start", "end", "label", "share"), span)) for span in find_spans(words, matches)])
        return out

    kind = documents.schema[doc_id].dataType.simpleString()
    return map_batches(
        documents.select(doc_id, text_bytes(text)), scan,
        f"doc_id {kind}, n_words long, places array<struct<start: long, label: string>>, "
        "spans array<struct<start: long, end: long, label: string, share: double>>",
    )


def license_summary(found: DataFrame) -> DataFrame:
    """One row per scanned document with its counts, labels and score.

    The score is 1 if a phrase names a licence, else the largest share of a template found.
    """
    starts = F.transform("places", lambda p: p["start"])
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    every = F.array_sort(F.array_union(F.transform("places", lambda p: p["label"]), F.transform("spans", lambda s: s["label"])))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0))).alias("score"),
    )
