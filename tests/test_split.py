"""Exact, repeatable splits."""

from pyspark.sql import functions as F

from cellarlab.operators.split import holdout_split, three_way_sizes, train_val_test_split


def _sizes(df):
    return {r.split: r["count"] for r in df.groupBy("split").count().collect()}


def test_sizes_follow_the_rule(spark):
    for n, want in [(5, (3, 1, 1)), (7, (4, 1, 2)), (10, (6, 2, 2)), (6497, (3898, 1299, 1300))]:
        df = spark.range(n).withColumnRenamed("id", "k")
        got = _sizes(train_val_test_split(df, ["k"], 123))
        assert (got.get("train", 0), got.get("validation", 0), got.get("test", 0)) == want
        assert three_way_sizes(n) == want


def test_membership_of_ten_keys(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    rows = {r.k: r.split for r in train_val_test_split(df, ["k"], 123).collect()}
    assert sorted(k for k, s in rows.items() if s == "train") == [0, 1, 5, 6, 7, 8]
    assert sorted(k for k, s in rows.items() if s == "validation") == [2, 9]
    assert sorted(k for k, s in rows.items() if s == "test") == [3, 4]


def test_independent_of_partitioning_and_order(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = {r.k: r.split for r in train_val_test_split(df, ["k"]).collect()}
    shuffled = df.repartition(7).orderBy(F.rand(5))
    b = {r.k: r.split for r in train_val_test_split(shuffled, ["k"]).collect()}
    assert a == b


def test_seed_changes_assignment(spark):
    df = spark.range(200).withColumnRenamed("id", "k")
    a = {r.k: r.split for r in holdout_split(df, ["k"], 123).collect()}
    b = {r.k: r.split for r in holdout_split(df, ["k"], 124).collect()}
    assert a != b
    assert sum(1 for s in a.values() if s == "train") == 120


def test_orders_key_sums(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/sf0.01/orders.parquet")
    out = train_val_test_split(orders, ["o_orderkey"], 123).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum("o_orderkey").alias("s")
    )
    got = {r.split: (r.n, r.s) for r in out.collect()}
    assert got == {
        "train": (9000, 67782186),
        "validation": (3000, 22577757),
        "test": (3000, 22132557),
    }
