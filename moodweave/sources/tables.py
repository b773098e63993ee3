"""Parquet tables in a folder, one ``<name>.parquet`` per table.

Reads are lazy: Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder."""
    return spark.read.parquet(table_path(root, name))
