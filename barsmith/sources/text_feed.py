"""Bars that arrive as text files, where a bad line must neither stop the run nor vanish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.functions.numeric import nan_to_null
from barsmith.sources.schemas import LANDED

MALFORMED = "malformed"
BAD_VALUE = "bad value"


def read_text_feed(spark: SparkSession, path: str, fmt: str = "json", schema: StructType = LANDED) -> DataFrame:
    """One row per line of JSON or CSV text: the columns of ``schema``, ``reason`` and ``line``.

    A line that cannot be taken apart is malformed, for example one that was cut off. Else a
    text that is no value of its column's type makes a bad value. Such lines keep their
    ``reason`` and text, with NULL in all other columns; good lines have neither. NaN
    becomes NULL. CSV files have no header.
    """
    texts = ", ".join(f"`{f.name}` string" for f in schema) + ", _bad string"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"}
    parse = {"json": F.from_json, "csv": F.from_csv}[fmt]
    lines = spark.read.text(path).select(F.col("value").alias("line"), parse("value", texts, options).alias("p"))
    values = {f.name: F.col(f"p.{f.name}").try_cast(f.dataType) for f in schema}
    wrong = F.exists(F.array(*[F.col(f"p.{name}").isNotNull() & value.isNull() for name, value in values.items()]), lambda x: x)
    cut_off = F.col("p").isNull() | F.col("p._bad").isNotNull()
    judged = lines.withColumn("reason", F.when(cut_off, MALFORMED).when(wrong, BAD_VALUE))
    good = F.col("reason").isNull()
    clean = {f.name: nan_to_null(values[f.name]) if f.dataType.typeName() == "double" else values[f.name] for f in schema}
    return judged.select(
        *[F.when(good, value).alias(name) for name, value in clean.items()], "reason", F.when(~good, F.col("line")).alias("line")
    )


def set_aside(feed: DataFrame, path: str, run: str) -> None:
    """Keep the rejected lines of a feed in the quarantine table at ``path``; the same run replaces its own lines."""
    rejected = feed.filter(F.col("reason").isNotNull()).select("reason", "line")
    rejected.write.mode("overwrite").parquet(f"{path}/run={run}")
