"""Managed tables in the session's catalog, found by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace whose tables live under ``location``; an existing one stays as it is."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{location}'")


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove all rows; the table's definition stays."""
    spark.sql(f"TRUNCATE TABLE {name}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table; a missing one is no error."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def reload_table(rows: DataFrame, name: str) -> DataFrame:
    """Fill table ``name`` with ``rows`` in place of what it held, creating it if absent.

    The rows are computed into a table of their own first, which is dropped at the end. So
    ``name`` is emptied only once they are complete, and they may come from it.
    """
    spark = rows.sparkSession
    incoming = f"{name}_incoming_{uuid.uuid4().hex[:12]}"
    rows.write.saveAsTable(incoming)
    if spark.catalog.tableExists(name):
        truncate_table(spark, name)
        spark.table(incoming).write.insertInto(name)
    else:
        spark.table(incoming).write.saveAsTable(name)
    drop_table(spark, incoming)
    spark.catalog.refreshTable(name)
    return spark.table(name)
