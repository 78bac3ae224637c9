"""Estimates for sizing lookup work."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, column: str, lg_config_k: int = 14) -> DataFrame:
    """Estimate of distinct non-null ``column`` values per ``group``.

    A HyperLogLog sketch (``hll_sketch_agg``, 2^``lg_config_k`` buckets;
    about 0.8 % standard error at the default) is built per task and merged,
    so the shuffle carries one small sketch per task and group however many
    values there are. The sketches themselves (``distinct_sketch``) can be
    stored and unioned later to size incremental runs without rescanning.
    """
    return distinct_sketches(df, group, column, lg_config_k).select(
        group, F.hll_sketch_estimate("distinct_sketch").cast("double").alias("distinct_estimate"))


def distinct_sketches(df: DataFrame, group: str, column: str, lg_config_k: int = 14) -> DataFrame:
    """Mergeable HyperLogLog sketches of ``column`` per ``group``."""
    return df.groupBy(group).agg(F.hll_sketch_agg(column, lg_config_k).alias("distinct_sketch"))


def heavy_hitters(df: DataFrame, column: str, min_share: float,
                  max_items_tracked: int = 10_000) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of all rows, with
    their estimated share.

    One aggregation pass: a mergeable frequent-items sketch
    (``approx_top_k``) plus the row count, both combined on the map side, so
    the shuffle carries one small sketch per task. The sketch over-counts by
    at most about ``3.5 / max_items_tracked`` of all rows, so shares near
    ``min_share`` are decided to within that margin.
    """
    k = 2 * math.ceil(1.0 / min_share)
    top = F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(max_items_tracked))
    summary = df.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (summary.select(F.explode("top").alias("t"), "total")
            .filter(F.col("t.count") >= F.lit(min_share) * F.col("total"))
            .select(F.col("t.item").alias(column),
                    (F.col("t.count") / F.col("total")).cast("double").alias("share_estimate")))
