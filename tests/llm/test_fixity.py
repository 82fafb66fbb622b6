import random

from chorus.llm import fixity

SCHEMA = "archive string, offset long, content string, hash string, place int"


def table(spark, records):
    return spark.createDataFrame([(a, o, c, "h", 0) for (a, o), c in records.items()], SCHEMA)


def test_every_difference_is_found(spark):
    rng = random.Random(8)
    ours = {(rng.choice(["a", "b", None]), rng.randrange(2**rng.choice([10, 21, 38]))): f"record {i}" for i in range(500)}
    ours |= {("sound", i * 700): "same" for i in range(300)} | {("a", 5): None, ("a", 6): ""}
    theirs, want = dict(ours), set()
    for key in rng.sample([k for k in ours if k[0] != "sound"], 30):
        if rng.random() < 0.5:
            theirs[key] = "x" * 100_000
            want.add((*key, "altered"))
        else:
            del theirs[key]
            want.add((*key, "missing"))
    theirs[("new", 0)] = theirs[("b", 2**50)] = "added"
    want |= {("new", 0, "extra"), ("b", 2**50, "extra")}
    assert {tuple(r) for r in fixity.audit_replica(table(spark, ours), table(spark, theirs)).collect()} == want


def test_equal_empty_and_repeated_records(spark):
    records = table(spark, {("a", 1): "x", ("a", None): "y"})
    assert fixity.audit_replica(records, records.repartition(5)).count() == 0
    assert fixity.audit_replica(records.limit(0), records.limit(0)).count() == 0
    assert {tuple(r) for r in fixity.audit_replica(records.union(records), records).collect()} == {("a", 1, "altered"), ("a", -1, "altered")}
