import random
from collections import defaultdict

from chorus.operators.closeness import closeness_by_sample, user_closeness
from chorus.sources.tables import message_log

SCHEMA = "sender string, receiver string"


def exact(log):
    """Breadth-first search from every user."""
    links, found = defaultdict(set), {}
    for a, b in log:
        if a is not None and b is not None:
            links[a].add(b)
    for user in {u for row in log for u in row if u is not None}:
        seen, ring, step, near = {user}, {user}, 0, 0.0
        while ring:
            step += 1
            ring = {x for u in ring for x in links[u]} - seen
            seen |= ring
            near += len(ring) / step
        found[user] = (len(seen) - 1, near)
    return found


def assert_close(found, want):
    assert len(found) == len(want)
    for column in (0, 1):
        errors = [(abs(r[column + 1] - want[r[0]][column]), want[r[0]][column]) for r in found]
        assert all(off <= max(3, 0.25 * value) for off, value in errors)
        assert sum(off <= max(1, 0.1 * value) for off, value in errors) >= 0.95 * len(errors)


def test_estimates_against_searching_from_each_user(spark):
    rng = random.Random(6)
    name = lambda: "hub" if rng.random() < 0.2 else f"u{rng.randrange(1500)}"
    # Random links, a chain that leads to them, and odd rows.
    log = [(name(), name()) for _ in range(2500)] + [(f"c{i}", f"c{i + 1}") for i in range(7)] + [("c7", "hub")]
    log += [("", "c0"), ("self", "self"), ("lone", None), (None, "u1"), ("u1", "u2"), ("u1", "u2")]
    found = user_closeness(spark.createDataFrame(log, SCHEMA)).collect()
    assert_close(found, exact(log))
    assert {tuple(r) for r in found if r.username in ("self", "lone")} == {("self", 0, 0.0), ("lone", 0, 0.0)}


def test_estimates_on_the_log(spark, sf001):
    log = message_log(spark, sf001).select("sender", "receiver")
    assert_close(user_closeness(log).collect(), exact({tuple(r) for r in log.collect()}))


def ring(rng, name, users):
    """Everybody writes to the next and to three others, so everybody reaches everybody."""
    return [(name(i), name(j % users)) for i in range(users) for j in (i + 1, *(rng.randrange(users) for _ in range(3)))]


def test_small_components_are_exact(spark):
    log = ring(random.Random(7), lambda i: f"u{i}", 400) + [("guest", "u0")]
    want = exact(log)
    found = user_closeness(spark.createDataFrame(log, SCHEMA)).collect()
    assert {r.username: (r.reached, round(r.closeness, 6)) for r in found} == {u: (n, round(c, 6)) for u, (n, c) in want.items()}


def test_a_sample_is_enough_where_users_reach_most_of_a_component(spark):
    log = ring(random.Random(8), lambda i: i, 1500) + [(2000, 2001), (2001, 0), (1, 2002)]
    found = closeness_by_sample(spark.createDataFrame(log, "src long, dst long").where("src <> dst").distinct()).collect()
    assert len(found) == 1502 and all(r.enough for r in found)
    want = exact(log)
    assert_close([(r.id, r.reached, r.closeness) for r in found], {u: want[u] for u in want if u != 2002})
