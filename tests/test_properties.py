"""Property tests of the group report against a brute-force computation in Python."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from chorus.operators import activity

NAMES = st.sampled_from(["a", "b", "c", "A", "a ", "", None])
GROUPS = st.sampled_from(["g1", "g10", "g2", "", None])
LOG = "id string, sender string, receiver string, date string, message string"


def brute_force(senders, directory):
    sent = Counter(s for s in senders if s is not None)
    totals, rows = {}, Counter()
    for g, u in directory:
        totals[g] = totals.get(g, 0) + (sent[u] if u is not None else 0)
        rows[g] += 1
    out = []
    for g in sorted(totals, key=lambda x: (x is not None, (x or "").encode())):
        value = Decimal(totals[g]) / Decimal(rows[g])
        out.append((g, float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))))
    return out


@settings(max_examples=25, deadline=None)
@given(senders=st.lists(NAMES, max_size=30), directory=st.lists(st.tuples(GROUPS, NAMES), max_size=12),
       parts=st.integers(1, 5), noise=st.text(max_size=3))
def test_report_equals_brute_force(spark, senders, directory, parts, noise):
    log = spark.createDataFrame([(str(i), s, noise, noise, noise) for i, s in enumerate(senders)], LOG).repartition(parts)
    d = spark.createDataFrame(directory, "group string, username string")
    got = [tuple(r) for r in activity.messages_per_user(log, d).collect()]
    assert got == brute_force(senders, directory)


def brute_reply_latency(rows, directory):
    """Per sender group: (messages, answered, latencies) by scanning every later reply."""
    import datetime

    def day(s):
        try:
            return datetime.date.fromisoformat(s) if s and len(s) == 10 else None
        except ValueError:
            return None

    valid = [(s, r, day(d)) for s, r, d in rows if s is not None and r is not None and day(d) is not None]
    members = {(g, u) for g, u in directory if u is not None}
    out = {}
    for s, r, d in valid:
        later = [d2 for s2, r2, d2 in valid if s2 == r and r2 == s and d2 >= d]
        latency = (min(later) - d).days if later else None
        for g, u in members:
            if u == s:
                out.setdefault(g, []).append(latency)
    return out


DAYS = st.sampled_from(["2021-01-01", "2021-01-02", "2021-01-04", "2021-02-28", "2021-02-30", "bad", None])
PEOPLE = st.sampled_from(["a", "b", "c", None])


@settings(max_examples=20, deadline=None)
@given(rows=st.lists(st.tuples(PEOPLE, PEOPLE, DAYS), max_size=25), hot=st.integers(0, 20),
       directory=st.lists(st.tuples(GROUPS, PEOPLE), max_size=8), parts=st.integers(1, 4))
def test_reply_latency_equals_brute_force(spark, rows, hot, directory, parts):
    from chorus.operators import reports

    # One pair takes many extra rows on one day, as a hot pair would.
    rows = rows + [("a", "b", "2021-01-02")] * hot
    log = spark.createDataFrame([(str(i), s, r, d, "m") for i, (s, r, d) in enumerate(rows)], LOG).repartition(parts)
    d = spark.createDataFrame(directory, "group string, username string")
    got = {r["group"]: (r["messages"], r["answered"], r["median_latency_days"], r["max_latency_days"])
           for r in reports.reply_latency_by_group(log, d).collect()}
    want = {}
    for g, lat in brute_reply_latency(rows, directory).items():
        answered = sorted(x for x in lat if x is not None)
        median = answered[(len(answered) + 1) // 2 - 1] if answered else None
        want[g] = (len(lat), len(answered), median, max(answered) if answered else None)
    assert got == want
