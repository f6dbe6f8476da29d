"""Keep the daily, gap and signal tables current while bars stream in.

The tables are Parquet partitioned into a fixed number of symbol buckets (a
hash of the symbol), so the file count does not grow with the number of
symbols. After each micro-batch only the touched (symbol, trading day) rows of
the daily table are recomputed, from the stored bars of those days; the daily
rows are the expensive part, since they aggregate the bars. The gap and signal
rows of every symbol in a touched bucket are then rebuilt from their daily
rows, which covers every later day whose 20-day means or previous-day values
depend on a changed day. Only touched buckets are replaced, so the tables
always equal a batch rebuild over all stored bars.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.functions.time import Session, local_wall_time, utc_date
from barsmith.operators import daily, signals
from barsmith.operators.bars import canonical_bars, localize, typed_bars
from barsmith.sources.schemas import DAILY, GOLD, SIGNALS
from barsmith.sources.sinks import path_exists, write_marker
from barsmith.sources.store import BarStore
from barsmith.sources.workspace import stored

TABLES = {"daily_session_summary": DAILY, "gold_gap_signals": GOLD, "signals": SIGNALS}

# Number of symbol buckets the derived tables are partitioned into.
BUCKETS = 32
BUCKET = "symbol_bucket"


def symbol_bucket(symbol: Column) -> Column:
    """Stable bucket of a symbol (Murmur3 hash, as Spark's hash partitioning uses)."""
    return F.pmod(F.hash(symbol), F.lit(BUCKETS))


def trading_date(ts: Column) -> Column:
    """The exchange's local date of a bar time."""
    return F.to_date(local_wall_time(ts, Session().tz))


def first_day(appended: DataFrame) -> dt.date:
    """A UTC day before which no bar belongs to a trading day of the ``appended`` rows."""
    return appended.agg(F.min(utc_date(F.col("DATETIME")))).first()[0] - dt.timedelta(days=2)


def earlier_rows(spark: SparkSession, store: BarStore, appended: DataFrame) -> DataFrame:
    """Stored rows that were there before the ``appended`` ones, from about their first day on.

    ``_first`` is the symbol's first new bar time, NULL without one. New bars lie after all
    that the store had of their symbol. So they repeat no bar, and need not be compared with any.
    """
    firsts = stored(appended.groupBy("symbol").agg(F.min("DATETIME").alias("_first")), "first-bars")
    rows = store.read(spark, first_day(appended)).join(firsts, "symbol", "left")
    return rows.filter(F.col("_first").isNull() | (F.col("DATETIME") < F.col("_first")))


@dataclass(frozen=True)
class GapTables:
    """Daily summary, gap table and latest signals under ``root``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema: StructType = TABLES[name]
        return spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def exists(self, spark: SparkSession) -> bool:
        """Whether a first build was completed; a stopped one does not count."""
        return path_exists(spark, f"{self.root}/_built")

    def _write(self, df: DataFrame, name: str, dynamic: bool) -> None:
        bucket = symbol_bucket(F.col("symbol"))
        rows = df.select(*TABLES[name].fieldNames(), bucket.alias(BUCKET)).repartition(BUCKET)
        w = rows.write.mode("overwrite").partitionBy(BUCKET)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
        w.parquet(self.path(name))

    def _stage(self, df: DataFrame, name: str, tag: str) -> DataFrame:
        path = f"{self.root}/_staging/{tag}/{name}"
        df.select(*TABLES[name].fieldNames()).write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(TABLES[name]).parquet(path)

    def rebuild(self, spark: SparkSession, store: BarStore) -> None:
        """Build all three tables from every stored bar."""
        self.build(spark, canonical_bars(store.read(spark)))

    def build(self, spark: SparkSession, bars: DataFrame) -> None:
        """Build all three tables from ``bars``, one for each symbol and time."""
        summary = self._stage(daily.daily_session_summary(bars), "daily_session_summary", "full")
        self._publish(summary, dynamic=False, tag="full")
        write_marker(spark, f"{self.root}/_built")

    def _publish(self, summary: DataFrame, dynamic: bool, tag: str) -> None:
        self._write(summary, "daily_session_summary", dynamic)
        gold = self._stage(daily.gap_features(daily.prior_day_features(summary)), "gold_gap_signals", tag)
        self._write(gold, "gold_gap_signals", dynamic)
        self._write(signals.scan_signals(gold), "signals", dynamic)

    def refresh(self, spark: SparkSession, store: BarStore, appended: DataFrame, tag: str) -> None:
        """Recompute what the ``appended`` stored rows change."""
        if appended.isEmpty():
            return
        keys = (
            localize(appended.select("symbol", F.col("DATETIME").alias("ts")))
            .select("symbol", "trading_date")
            .distinct()
        )
        buckets = keys.select(symbol_bucket(F.col("symbol")).alias(BUCKET)).distinct()
        # Only the first new day of a symbol can have earlier bars.
        same_day = trading_date(F.col("DATETIME")) == trading_date(F.col("_first"))
        begun = canonical_bars(earlier_rows(spark, store, appended).filter(same_day))
        fresh = daily.daily_session_summary(begun.unionByName(typed_bars(appended)))
        kept = (
            self.read(spark, "daily_session_summary")
            .withColumn(BUCKET, symbol_bucket(F.col("symbol")))
            .join(buckets, BUCKET, "left_semi")
            .drop(BUCKET)
            .join(keys, ["symbol", "trading_date"], "left_anti")
        )
        summary = self._stage(kept.unionByName(fresh.select(*DAILY.fieldNames())), "daily_session_summary", tag)
        self._publish(summary, dynamic=True, tag=tag)
