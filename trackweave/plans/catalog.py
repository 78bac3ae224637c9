"""Jobs over the track catalog: the flat layout, document serialisation and
an audit of what the flat layout loses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.operators.enrich import catalog_documents
from trackweave.operators.flatten import flatten_tracks
from trackweave.plans.sql_common import FLAT_SELECT
from trackweave.sources.tables import read_table

SEPARATOR = ", "


def flatten_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog track in the nine-column flat layout."""
    return flatten_tracks(read_table(spark, root, "track_catalog"))


FLATTEN_CATALOG_SQL = f"SELECT {FLAT_SELECT} FROM track_catalog t"


def serialize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog track as one JSON line: all fields, nulls written as
    null, non-ASCII text as is."""
    return catalog_documents(read_table(spark, root, "track_catalog"))


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, lambda x: F.coalesce(pred(x), F.lit(False))), F.lit(False))


def _has_sep(c: Column) -> Column:
    return c.contains(SEPARATOR)


def lossy_flattening(spark: SparkSession, root: str) -> DataFrame:
    """Catalog tracks whose flat form loses information, with the reasons:
    ``null_array`` (a null list reads like an empty one), ``null_element``
    (skipped elements put names and URIs out of step) and
    ``separator_in_value`` (a value containing the list separator)."""
    cat = read_table(spark, root, "track_catalog")
    null_array = (F.col("album").isNull() | F.col("album.artists").isNull()
                  | F.col("artists").isNull() | F.col("available_markets").isNull())
    null_element = (
        _any(F.col("artists"), lambda a: a["name"].isNull() | a["uri"].isNull())
        | _any(F.col("album.artists"), lambda a: a["uri"].isNull())
        | _any(F.col("available_markets"), lambda m: m.isNull()))
    separator = (
        _any(F.col("artists"), lambda a: _has_sep(a["name"]) | _has_sep(a["uri"]))
        | _any(F.col("album.artists"), lambda a: _has_sep(a["uri"]))
        | _any(F.col("available_markets"), _has_sep))
    labels = F.array(
        F.when(null_array, F.lit("null_array")),
        F.when(null_element, F.lit("null_element")),
        F.when(separator, F.lit("separator_in_value")))
    return (cat.select(F.col("uri").alias("track_uri"),
                       F.filter(labels, lambda x: x.isNotNull()).alias("reasons"))
            .filter(F.size("reasons") > 0))


LOSSY_FLATTENING_SQL = """
WITH f AS (
  SELECT uri,
    (album IS NULL OR album.artists IS NULL OR artists IS NULL OR available_markets IS NULL) AS c1,
    (coalesce(len(list_filter(artists, lambda x: x IS NULL OR x.name IS NULL OR x.uri IS NULL)), 0) > 0
     OR coalesce(len(list_filter(album.artists, lambda x: x IS NULL OR x.uri IS NULL)), 0) > 0
     OR coalesce(len(list_filter(available_markets, lambda x: x IS NULL)), 0) > 0) AS c2,
    (coalesce(len(list_filter(artists, lambda x: coalesce(contains(x.name, ', '), false)
                                         OR coalesce(contains(x.uri, ', '), false))), 0) > 0
     OR coalesce(len(list_filter(album.artists, lambda x: coalesce(contains(x.uri, ', '), false))), 0) > 0
     OR coalesce(len(list_filter(available_markets, lambda x: coalesce(contains(x, ', '), false))), 0) > 0) AS c3
  FROM track_catalog
)
SELECT uri AS track_uri,
  list_filter([CASE WHEN c1 THEN 'null_array' END, CASE WHEN c2 THEN 'null_element' END,
               CASE WHEN c3 THEN 'separator_in_value' END], lambda x: x IS NOT NULL) AS reasons
FROM f WHERE c1 OR c2 OR c3
"""
