import math
from collections import defaultdict

from chorus.plans import sketches as plans
from tests.helpers import assert_rows_equal, duck


def test_heavy_hitters_match_oracle(spark, odd):
    assert_rows_equal(plans.heavy_hitter_senders(spark, odd), plans.HEAVY_HITTER_SENDERS_SQL, odd)
    assert "user_7" in {r["sender"] for r in plans.heavy_hitter_senders(spark, odd).collect()}


def test_distinct_estimates_within_tolerance(spark, sf001):
    exact = {(g, str(d)): n for g, d, n in duck(sf001).execute(plans.EXACT_DISTINCT_SENDERS_PER_GROUP_DAY_SQL).fetchall()}
    got = {(r["group"], str(r["date"])): r["active_members"] for r in plans.approx_distinct_senders_per_group_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = 0
    for key, n in exact.items():
        est = got[key]
        if n <= 20:
            assert abs(est - n) <= 1
        assert abs(est - n) <= 0.15 * n
        close += abs(est - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_quantile_estimates_within_rank_tolerance(spark, odd):
    values = defaultdict(list)
    for g, c in duck(odd).execute(plans.EXACT_MEMBER_COUNTS_SQL).fetchall():
        values[g].append(c)
    got = {r["group"]: (r["p50"], r["p90"]) for r in plans.approx_member_count_quantiles(spark, odd).collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, est in zip((50, 90), got[g]):
            target = math.ceil(p * n / 100)
            slack = max(1, math.ceil(0.01 * n))
            positions = [i + 1 for i, v in enumerate(vs) if v == est]
            assert positions and min(abs(pos - target) for pos in positions) <= slack, (g, p, est)


def test_distinct_sketch_option_stays_within_tolerance(spark, sf001):
    from chorus.operators.sketches import approx_distinct_senders_per_group_day
    from chorus.sources.tables import group_directory, message_log

    exact = {(g, str(d)): n for g, d, n in duck(sf001).execute(plans.EXACT_DISTINCT_SENDERS_PER_GROUP_DAY_SQL).fetchall()}
    df = approx_distinct_senders_per_group_day(message_log(spark, sf001), group_directory(spark, sf001), rsd=0.01)
    got = {(r["group"], str(r["date"])): r["active_members"] for r in df.collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 1 for k, n in exact.items() if n <= 20)
    assert sum(abs(got[k] - n) <= 0.05 * n for k, n in exact.items()) >= 0.95 * len(exact)
