from pyspark.sql import functions as F
from nearmiss.operators.partitioning import split_hot_keys


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copied_rows_are_never_collected_for_a_broadcast(spark):
    many = spark.range(1000).select("id", (F.col("id") % 7).alias("key"))
    few = spark.range(7).select(F.col("id").alias("key"), F.explode(F.sequence(F.lit(1), F.lit(50))).alias("copy"))
    for rows_per_task in (10**6, 10):
        left, right, keys = split_hot_keys(many, few, ["key"], "id", rows_per_task)
        joined = left.join(right, keys)
        assert joined.count() == 50_000
        assert "SortMergeJoin" in _plan(joined)


def test_a_key_is_split_by_the_weight_of_its_rows(spark):
    many = spark.createDataFrame([(i, i // 20, 1000 if i < 20 else 1) for i in range(40)], "id long, key long, pairs long")
    few = spark.createDataFrame([(0, "a"), (1, "b")], "key long, name string")
    left, right, keys = split_hot_keys(many, few, ["key"], "id", 2000, "pairs")
    assert keys == ["key", "_share"]
    assert {r.key: r["count"] for r in right.groupBy("key").count().collect()} == {0: 10, 1: 1}
    assert left.join(right, keys).count() == 40
