"""Readers for the bar tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barsmith.sources.schemas import LANDED, STORED, TABLE_SCHEMAS, WATCHLIST
from barsmith.sources.sinks import path_exists, read_or_empty


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables.

    A table is either ``<root>/<name>.parquet`` (a file or folder) or a plain
    ``<root>/<name>`` folder.
    """
    base = root.rstrip("/")
    folder = f"{base}/{name}"
    return folder if path_exists(SparkSession.active(), folder) else f"{folder}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan Parquet with a declared schema; absent columns read as NULL."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known bar tables from ``root`` with its schema."""
    return read_parquet(spark, table_path(root, name), TABLE_SCHEMAS[name])


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType = LANDED) -> DataFrame:
    """Read landed vendor files for many symbols. An empty folder gives an empty frame."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "landed_bars"), LANDED)


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    """The stored bars; before the first load there is no table, which reads as empty."""
    return read_or_empty(spark, table_path(root, "bronze_bars"), STORED)


def read_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "watchlist"), WATCHLIST)
