"""Stored bar tables in an external relational warehouse, over JDBC.

Reads are split into parallel range scans on a numeric or time column, so
one large table is read by many tasks instead of one connection. Connection
details always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple:
    """Smallest and largest value of ``column``, from a one-row query run by the warehouse."""
    query = f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}'
    row = spark.read.jdbc(url, f"({query}) bounds", properties=properties).first()
    return row[0], row[1]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = "DATETIME",
    num_partitions: int = 64,
    lower_bound=None,
    upper_bound=None,
    predicates: list[str] | None = None,
    fetch_size: int = 10_000,
    **properties: str,
) -> DataFrame:
    """Scan ``table`` with parallel range reads.

    With ``predicates`` each predicate becomes one partition (e.g. one per
    symbol group or month). Otherwise the range of ``partition_column`` is cut
    into ``num_partitions`` strides; missing bounds are asked from the
    warehouse. Filters and column selections on the result are pushed into the
    generated SQL.
    """
    props = {"fetchsize": str(fetch_size), **properties}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        lower_bound, upper_bound = column_bounds(spark, url, table, partition_column, props)
        if lower_bound is None:
            return spark.read.jdbc(url, table, properties=props)
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", num_partitions)
        .options(**props)
        .load()
    )


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", truncate: bool = True,
               batch_size: int = 10_000, **properties: str) -> None:
    """Write to a warehouse table.

    ``mode="overwrite"`` with ``truncate`` empties the table and keeps its
    definition (types, grants, indexes) instead of dropping and recreating it.
    """
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", str(truncate).lower())
        .option("batchsize", batch_size)
        .options(**properties)
        .mode(mode)
        .save()
    )
