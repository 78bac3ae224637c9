"""Salted joins give exactly the plain join's rows, and spread a hot key."""

from tests.helpers import assert_same, spark_rows
from trackweave.operators.skew import hot_keys, salted_join
from pyspark.sql import functions as F


def test_salted_join_equals_plain_join_on_skewed_keys(spark):
    # Made-up skewed rows: key "hot" carries 60 % of them; "gone" is unknown.
    rows = [(i, "hot" if i % 10 < 6 else ("gone" if i % 10 == 9 else f"k{i % 7}"))
            for i in range(5000)]
    left = spark.createDataFrame(rows, "id int, key string")
    right = spark.createDataFrame([("hot", "H")] + [(f"k{j}", f"K{j}") for j in range(7)],
                                  "key string, name string")
    hot = hot_keys(left, "key", 0.05)
    assert {r.key for r in hot.collect()} >= {"hot"}
    for how in ("left", "inner"):
        got = salted_join(left, right, "key", how, F.col("id"), hot, buckets=16)
        assert_same(spark_rows(got.select("id", "key", "name")),
                    spark_rows(left.join(right, "key", how).select("id", "key", "name")), how)
    # With a plain shuffle join, the hot key's rows land in several partitions.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled",
                                            "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spread = salted_join(left, right, "key", "left", F.col("id"), hot, buckets=16) \
            .filter("key = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
        plain = left.join(right, "key", "left").filter("key = 'hot'") \
            .select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plain == 1 and spread > 1
