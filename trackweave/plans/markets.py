"""Where the listed tracks can be played."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackweave.operators.lists import uri_line_counts
from trackweave.plans.sql_common import LIST_LINES_CTE
from trackweave.sources.tables import read_table


def market_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per market, the listed tracks available and missing there, and the share of list
    mentions that can be played.

    What a market lacks is what all listed tracks have less what it has itself, so no
    track is ever paired with the markets in which it is missing."""
    mentions = uri_line_counts(read_table(spark, root, "uri_lines"), per_shard=False)
    catalog = read_table(spark, root, "track_catalog").select(F.col("uri").alias("track_uri"), "available_markets")
    listed = catalog.filter(F.col("available_markets").isNotNull()).join(
        mentions.select("track_uri", F.col("lines").alias("mentions")), "track_uri")
    # A null market carries the totals: each track counts once there.
    codes = F.array_union(F.filter("available_markets", lambda m: m.isNotNull()), F.array(F.lit(None).cast("string")))
    held = listed.select("mentions", F.explode(codes).alias("market")).groupBy("market").agg(
        F.count(F.lit(1)).alias("tracks"), F.sum("mentions").alias("mentions"))
    everywhere = Window.partitionBy(F.lit(0))  # one row for each market there is: a few hundred

    def total(column: str):
        return F.max(F.when(F.col("market").isNull(), F.col(column))).over(everywhere)

    return held.withColumns({"all_tracks": total("tracks"), "all_mentions": total("mentions")}) \
        .filter("market is not null").select(
        "market", F.col("tracks").alias("available_tracks"),
        (F.col("all_tracks") - F.col("tracks")).alias("missing_tracks"),
        (F.col("all_mentions") - F.col("mentions")).alias("missing_mentions"),
        (F.col("mentions") / F.col("all_mentions")).alias("playable_share"))


MARKET_GAPS_SQL = f"""
WITH {LIST_LINES_CTE},
listed AS (
  SELECT t.uri, t.available_markets AS markets, count(*) AS mentions FROM checked c JOIN track_catalog t ON t.uri = c.s
  WHERE c.valid AND t.available_markets IS NOT NULL GROUP BY ALL
),
codes AS (SELECT DISTINCT unnest(markets) AS market FROM listed)
SELECT market, count(*) FILTER (WHERE list_contains(markets, market)) AS available_tracks,
       count(*) FILTER (WHERE NOT list_contains(markets, market)) AS missing_tracks,
       coalesce(sum(mentions) FILTER (WHERE NOT list_contains(markets, market)), 0)::BIGINT AS missing_mentions,
       sum(mentions) FILTER (WHERE list_contains(markets, market)) / sum(mentions) AS playable_share
FROM listed, codes WHERE market IS NOT NULL GROUP BY market
"""
