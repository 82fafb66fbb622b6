import random

from chorus.operators.conversations import conversation_sessions
from chorus.plans import feed
from chorus.schemas import FEED_SCHEMA
from chorus.streaming import alarms
from chorus.streaming.jobs import run_available
from tests.helpers import assert_rows_equal


def made_up_feed(seed, rows=900):
    """Random messages of few users, half of them between one pair, with redeliveries and odd rows."""
    rng = random.Random(seed)
    user = lambda: rng.choice("abc") if rng.random() < 0.3 else rng.choice("ab")
    found = [(i, rng.randrange(0, 4000), user(), user(), rng.choice(["x", "", None])) for i in range(rows)]
    return found + rng.choices(found, k=80) + [(5000, None, "a", "b", "x"), (5001, 9, None, "b", "x"), (5002, 9, "a", None, "x"), (5003, -50, "", "a", "x")]


def test_conversations_agree_with_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_rows_equal(feed.conversation_sessions(spark, folder), feed.CONVERSATION_SESSIONS_SQL, folder)


def test_conversations_of_a_busy_pair(spark):
    rows = made_up_feed(1)
    pairs = {}
    for _, sent, a, b, _ in set(r for r in rows if r[1] is not None and r[2] is not None and r[3] is not None and r[2] != r[3]):
        pairs.setdefault((min(a, b), max(a, b)), []).append((sent, a))
    want = []
    for (a, b), sent in pairs.items():
        parts = []
        for at, who in sorted(sent):
            if not parts or at - parts[-1][-1][0] > 12:
                parts.append([])
            parts[-1].append((at, who))
        for part in parts:
            start, opener = part[0]
            other = [at for at, who in part if who != opener]
            want.append((a, b, start, part[-1][0], len(part), opener, other[0] - start if other else None))
    found = conversation_sessions(spark.createDataFrame(rows, FEED_SCHEMA).repartition(7), pause_ms=12)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def unanswered(rows, patience):
    messages = {r for r in rows if None not in r[1:4] and r[2] != r[3]}
    latest = max(r[1] for r in messages)
    answered = lambda m: any(r[2] == m[3] and r[3] == m[2] and m[1] < r[1] <= m[1] + patience for r in messages)
    return sorted(m[:4] for m in messages if m[1] + patience <= latest and not answered(m))


def test_alarms_are_right_after_every_batch_and_restart(spark, tmp_path):
    rows = made_up_feed(2, rows=300)
    random.Random(5).shuffle(rows)
    landing, store, table, checkpoint = (str(tmp_path / name) for name in ("in", "store", "table", "checkpoint"))
    withdrawn, before = 0, set()
    for n in range(3):
        spark.createDataFrame(rows[n::3], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_available(alarms.unanswered_message_alarms(alarms.read_feed_stream(spark, landing), store, table, checkpoint, patience_ms=25))
        found = sorted(map(tuple, alarms.open_alarms(spark, store, table, patience_ms=25).collect()))
        assert found == unanswered([r for k in range(n + 1) for r in rows[k::3]], 25)
        withdrawn += len(before - set(found))
        before = set(found)
    assert withdrawn > 0 and before
    # The last batch is done again, as after a stop before its end was noted.
    for name in ("2", ".2.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    run_available(alarms.unanswered_message_alarms(alarms.read_feed_stream(spark, landing), store, table, checkpoint, patience_ms=25))
    assert sorted(map(tuple, alarms.open_alarms(spark, store, table, patience_ms=25).collect())) == found
