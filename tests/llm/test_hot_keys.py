from collections import Counter

from pyspark.sql import functions as F

from tabflow.llm.hot_keys import join_dealt


def test_a_frequent_key_is_dealt_over_tasks(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, F.col("id") % 500).otherwise(-1).alias("key"))
    lookup = spark.createDataFrame([(k, f"of {k}") for k in range(-1, 400)], "key long, name string")
    counts = rows.groupBy("key").agg(F.count("*").alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for how in ("inner", "left"):
            joined = join_dealt(rows, lookup, ["key"], counts, F.xxhash64("id"), how)
            found = joined.withColumn("task", F.spark_partition_id()).collect()
            want = [(i, i % 500 if i % 3 == 0 else -1) for i in range(6000)]
            want = [(i, k, f"of {k}" if k < 400 else None) for i, k in want if how == "left" or k < 400]
            assert sorted((r["id"], r["key"], r["name"]) for r in found) == want
            tasks = Counter(r["task"] for r in found if r["key"] == -1)
            assert len(tasks) == 8 and max(tasks.values()) < 1000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_without_rows(spark):
    rows = spark.createDataFrame([], "key long, id long")
    counts = rows.groupBy("key").agg(F.count("*").alias("n"))
    assert join_dealt(rows, rows.select("key", F.lit(1).alias("x")), ["key"], counts, F.xxhash64("id"), "left").collect() == []
