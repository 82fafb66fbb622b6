from pyspark.sql import functions as F

from chorus import session


def test_shared_folder_comes_from_the_session_setting(spark):
    base = session.shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = session.new_path(spark, "x"), session.new_path(spark, "x")
    assert a != b and a.startswith(base + "/x-")


def test_cut_lineage_keeps_rows_and_shortens_the_plan(spark):
    df = spark.range(100).withColumnRenamed("id", "n")
    for _ in range(20):
        df = df.withColumn("n", df["n"] + 1)
    cut = session.cut_lineage(df)
    assert sorted(r["n"] for r in cut.collect()) == list(range(20, 120))
    assert "Project" not in cut._jdf.queryExecution().analyzed().toString()


def test_shuffle_partitions_scale_with_input():
    gib = 1024**3
    assert session.shuffle_partitions_for(0) == 8
    assert session.shuffle_partitions_for(10 * gib) == 40
    assert session.shuffle_partitions_for(100 * 1024 * gib) == 409600


def test_shuffles_are_sized_from_the_input_files(spark, tmp_path, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    (tmp_path / "part-1.csv").write_text("x" * 1000)
    monkeypatch.setattr(session, "shuffle_partitions_for", lambda size: size // 100)
    session.size_shuffles(spark, f"{tmp_path}/*.csv", f"{tmp_path}/missing")
    found = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == "10"


def test_parts_hold_a_bounded_number_of_rows_however_small_they_are(spark):
    rows = 20_000
    dealt = session.dealt_by_rows(spark.range(rows).select((F.col("id") % 5_000).alias("key")), rows, "key", together=500)
    parts = dealt.groupBy("key").agg(F.count(F.lit(1)).alias("n")).groupBy(F.spark_partition_id()).agg(F.sum("n").alias("n")).collect()
    assert sum(p["n"] for p in parts) == rows
    assert max(p["n"] for p in parts) <= 2 * 500
