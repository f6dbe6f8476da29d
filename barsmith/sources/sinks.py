"""Sinks: append, overwrite and publish tables as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, whatever the scheme; a bare path belongs to the cluster's default one."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system that Spark reads."""
    where, fs = hadoop_path(spark, path)
    return fs.exists(where)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, sorted; none if it does not exist."""
    where, fs = hadoop_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(where)) if fs.exists(where) else []


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    where, fs = hadoop_path(spark, path)
    fs.create(where, True).close()


def read_small(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    where, fs = hadoop_path(spark, path)
    stream = fs.open(where)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_small(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. It appears under its name only once it is complete."""
    folder, _, name = path.rpartition("/")
    where, fs = hadoop_path(spark, path)
    part, _ = hadoop_path(spark, f"{folder}_incomplete/{name}")
    stream = fs.create(part, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    fs.mkdirs(where.getParent())
    if not fs.rename(part, where):
        raise OSError(f"cannot create {path}")


#: An overwritten table alternates between two folders, so the version before is still there for its readers.
SLOTS = ("even", "odd")


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder with the latest complete version of an overwritten table; none before the first."""
    done = list_names(spark, f"{path}/_versions")
    return f"{path}/{SLOTS[int(done[-1]) % 2]}" if done else None


def overwrite_table(df: DataFrame, path: str) -> str:
    """Replace all rows of a Parquet table, whose schema is then that of ``df``; returns the new version's folder.

    The rows may come from the table itself. They are written beside the current version,
    and the table switches to them once they are complete. A job that stops before leaves
    the old version readable, and running it again starts over.
    """
    spark = df.sparkSession
    version = len(list_names(spark, f"{path}/_versions"))
    folder = f"{path}/{SLOTS[version % 2]}"
    df.write.mode("overwrite").parquet(folder)
    write_marker(spark, f"{path}/_versions/{version:08d}")
    return folder


def read_overwritten(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table written by :func:`overwrite_table`."""
    folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    return spark.read.parquet(folder)


def publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Materialize ``df`` as table ``name`` under ``root``, replacing an earlier one.

    Returns the published table read back, also registered as a temporary view
    named ``name`` so it can be queried with SQL.
    """
    spark = df.sparkSession
    out = spark.read.schema(df.schema).parquet(overwrite_table(df, f"{root.rstrip('/')}/{name}"))
    out.createOrReplaceTempView(name)
    return out


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame when it does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def materialize(df: DataFrame, name: str, kind: str = "table", root: str | None = None,
                namespace: str | None = None) -> DataFrame:
    """Publish a result as a table or a view.

    ``kind="view"`` registers a temporary view (the plan stays lazy).
    ``kind="table"`` writes Parquet under ``root[/namespace]/name``, replacing an
    earlier version, and registers the read-back table as a view.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table":
        raise ValueError(f"kind must be 'table' or 'view', not {kind!r}")
    if root is None:
        raise ValueError("a table needs a root folder")
    base = root.rstrip("/") + (f"/{namespace}" if namespace else "")
    return publish(df, base, name)
