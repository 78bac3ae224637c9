"""Parquet tables laid out as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table. Projections and filters applied later reach the
    Parquet scan (column pruning, pushed filters)."""
    return spark.read.parquet(table_path(root, name))
