"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float,
             max_items_tracked: int = 10_000) -> DataFrame:
    """Keys of ``df`` holding at least ``min_share`` of its rows, found with a
    mergeable frequent-items sketch in one map-side-combined pass. No more than
    ``1 / min_share`` keys can hold that share, which bounds the result."""
    max_keys = math.ceil(1 / min_share)
    top = F.call_function("approx_top_k", F.col(key), F.lit(max_keys), F.lit(max_items_tracked))
    summary = df.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (summary.select(F.explode("top").alias("t"), "total")
            .filter(F.col("t.count") >= F.lit(min_share) * F.col("total"))
            .select(F.col("t.item").alias(key)))


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str, spread: Column,
                hot: DataFrame, buckets: int = 64) -> DataFrame:
    """Join ``left`` to ``right`` (unique on ``key``) so that each hot key's
    left rows are spread over ``buckets`` tasks.

    Left rows of a hot key get salt ``pmod(hash(spread), buckets)``, others
    salt 0; the right rows of hot keys are replicated once per salt (only
    those rows: ``hot`` is bounded), others keep salt 0. The join on
    ``(key, salt)`` then gives exactly the rows of the plain join.
    """
    marks = F.broadcast(hot.select(F.col(key).alias("_hot_key"), F.lit(True).alias("_hot")))
    lf = left.join(marks, left[key] == marks["_hot_key"], "left").drop("_hot_key")
    lf = lf.withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.hash(spread), F.lit(buckets)))
                       .otherwise(F.lit(0))).drop("_hot")
    rt = right.join(marks, right[key] == marks["_hot_key"], "left").drop("_hot_key")
    rt = rt.withColumn("_salt", F.explode(
        F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    )).drop("_hot")
    return lf.join(rt, [key, "_salt"], how).drop("_salt")
