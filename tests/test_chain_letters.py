import random
import re
from collections import defaultdict

from chorus.operators.chain_letters import chain_letters
from chorus.schemas import FEED_SCHEMA


def every_passage(rows, min_words, min_senders):
    """All passages of all messages, each compared with those that are one word longer."""
    senders, times = defaultdict(set), defaultdict(list)
    for _, sent, sender, _, message in rows:
        words = [w.lower() for w in re.findall(r"[^\W_]+", message or "")]
        for a in range(len(words)) if sender is not None else ():
            for b in range(a + min_words, len(words) + 1):
                senders[tuple(words[a:b])].add(sender)
                times[tuple(words[a:b])] += [] if sent is None else [sent]
    longer = defaultdict(int)
    for passage, who in senders.items():
        for part in (passage[1:], passage[:-1]):
            longer[part] = max(longer[part], len(who))
    return sorted(
        (" ".join(p), len(p), len(who), min(times[p], default=None)) for p, who in senders.items() if len(who) >= min_senders and longer[p] < len(who)
    )


def found(spark, rows, *limits):
    return sorted(map(tuple, chain_letters(spark.createDataFrame(rows, FEED_SCHEMA), *limits).collect()))


def test_same_as_comparing_all_passages(spark):
    # Made-up letters that users pass on with changes, cuts and own words around them.
    rng = random.Random(8)
    letters = [[rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)] for n in (9, 30, 55)] + [["spam", "Eggs"] * 12, ["x"] * 20]
    rows = []
    for i in range(90):
        text = list(rng.choice(letters))
        if rng.random() < 0.6:
            text[rng.randrange(len(text))] = rng.choice("abcé9")
        if rng.random() < 0.5:
            text = text[rng.randrange(4):len(text) - rng.randrange(4)]
        text = [rng.choice("pq")] * rng.randrange(3) + text + [rng.choice("pq")] * rng.randrange(3)
        message = rng.choice([" ", ", ", "_", "\n"]).join(rng.choice([w, w.upper()]) for w in text)
        rows.append((i, rng.choice([None, i, 1000 - i]), rng.choice([None, *"ABCDEFG"]), "r", message))
    rows += rows[:20] + [(1, 1, "A", "r", None), (1, 1, "B", None, ""), (None, None, None, None, None)]
    want = every_passage(rows, 4, 3)
    assert len(want) > 50 and max(n for _, n, _, _ in want) > 32
    assert found(spark, rows, 4, 3) == want


def test_one_letter_in_most_messages(spark):
    # Made-up: 300 users pass the same letter on, each with another greeting; three stop early.
    letter = " ".join(f"w{i}" for i in range(40))
    rows = [(i, i, f"u{i}", "r", f"hello{i} {letter}") for i in range(300)] + [(i, None, f"v{i}", "r", letter[: letter.index(" w30")]) for i in range(3)]
    assert found(spark, rows) == sorted([(letter, 40, 300, 0), (letter[: letter.index(" w30")], 30, 303, 0)])


def test_nothing_to_find(spark):
    assert found(spark, []) == [] and found(spark, [(1, 1, "a", "b", "too short")]) == []
