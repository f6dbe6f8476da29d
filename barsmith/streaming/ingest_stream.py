"""Ingest landed fetches as a stream.

Each micro-batch may hold many fetches. Applying them one at a time in
(fetched_at, batch_id) order is equivalent to one declarative step: a fetch's
mark is the larger of the symbol's stored mark and the latest bar of every
earlier fetch of the symbol in the micro-batch, because an earlier fetch
either appended its latest bar or already lay at or below the mark. That
running maximum is a window over the small one-row-per-fetch table, so the
whole micro-batch is processed by a few joins and aggregations, without a
loop on the driver.

Exactly once: every micro-batch is a run of the store, named after the query and the
epoch. A micro-batch that runs again after a failure finds its run committed, or replaces
what it had written.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators import ingest, replay
from barsmith.operators.bars import canonical_bars
from barsmith.sources.schemas import APPENDED, LANDED, PRICE_COLUMNS
from barsmith.sources.sinks import hadoop_path
from barsmith.sources.store import BarStore
from barsmith.sources.tables import read_landed, read_stored, table_path
from barsmith.sources.workspace import run_dir, stored
from barsmith.streaming.gap_tables import GapTables
from barsmith.streaming.trade_table import TradeTable


def fetch_marks(batch: DataFrame, marks: DataFrame) -> DataFrame:
    """``_mark`` per fetch (batch_id): the symbol's mark as seen by that fetch."""
    fetches = batch.groupBy("batch_id").agg(
        F.min("symbol").alias("symbol"),
        F.min("fetched_at").alias("fetched_at"),
        F.max("datetime").alias("_max_dt"),
    )
    earlier = Window.partitionBy("symbol").orderBy("fetched_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = fetches.withColumn("_prior", F.max("_max_dt").over(earlier))
    return prior.join(marks, "symbol", "left").select("batch_id", F.greatest("hwm", "_prior").alias("_mark"))


def ingest_fetches(batch: DataFrame, marks: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Rows to append for a set of fetches applied in (fetched_at, batch_id) order; ``marks`` are the stored ones."""
    # Stored first, the marks are known to be few, and no bar is shuffled to meet them.
    marked = batch.join(stored(fetch_marks(batch, marks), "fetch-marks"), "batch_id")
    fresh = marked.filter(F.col("_mark").isNull() | (F.col("datetime") > F.col("_mark")))
    picked = ingest.pick_versions(fresh.select("symbol", "datetime", *PRICE_COLUMNS, "volume"))
    return ingest.stamp_load_time(ingest.to_stored_names(picked), now)


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed fetch files as a stream with the declared schema.

    ``landing`` is a folder of Parquet files, or one Parquet file, in which case
    its folder is watched for that file name only.
    """
    reader = spark.readStream.schema(LANDED)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    where, fs = hadoop_path(spark, landing)
    if fs.getFileStatus(where).isFile():
        return reader.option("pathGlobFilter", where.getName()).parquet(where.getParent().toString())
    return reader.parquet(landing)


def stream_ingest(
    spark: SparkSession,
    landing: str,
    store: BarStore,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    max_files_per_trigger: int | None = None,
    now: dt.datetime | Column | None = None,
) -> None:
    """Ingest everything available under ``landing`` into ``store``, then stop.

    ``on_batch(appended, epoch_id)`` runs after each micro-batch's append,
    e.g. to refresh derived tables; it must be idempotent.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        run = f"{query}-{epoch_id:08d}"
        if not store.committed(spark, run):
            store.append(ingest_fetches(batch, store.marks(spark), now), run)
        if on_batch is not None:
            on_batch(store.read_run(spark, run).select(*APPENDED.fieldNames()), epoch_id)

    reader = landing_stream(spark, landing, max_files_per_trigger)
    writer = reader.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def signal_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signal that each past fetch would have led to, and whether it was about the day of the fetch."""
    landed, known = read_landed(spark, tables_dir), read_stored(spark, tables_dir)
    marks = ingest.high_water_marks(known)
    fetches = landed.groupBy("batch_id").agg(
        F.min("symbol").alias("symbol"), F.min("fetched_at").alias("fetched_at"), F.max("datetime").alias("_last")
    )
    reached = fetches.join(fetch_marks(landed, marks), "batch_id").withColumn("reached", F.greatest("_mark", "_last"))
    bars = canonical_bars(known.unionByName(ingest_fetches(landed, marks), allowMissingColumns=True))
    return replay.signal_replay(reached, bars).select(
        "batch_id", "symbol", "fetched_at", "trading_date", "gap_value", "gap_percentage", "signal", "is_current"
    )


def stream_ingest_landed_bars(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the landed fetches into a store continuing the stored table; returns every appended row."""
    root = out_root or run_dir(spark, "stream-ingest")
    store = BarStore(f"{root}/store", (table_path(tables_dir, "bronze_bars"),))
    stream_ingest(spark, table_path(tables_dir, "landed_bars"), store, f"{root}/checkpoint")
    return store.read_own(spark).select(*[f.name for f in APPENDED.fields])


def _stream_with_tables(spark: SparkSession, tables_dir: str, root: str, trades: TradeTable | None = None) -> GapTables:
    store = BarStore(f"{root}/store", (table_path(tables_dir, "bronze_bars"),))
    tables = GapTables(f"{root}/tables")
    if not tables.exists(spark):
        tables.rebuild(spark, store)
    if trades is not None and not trades.exists(spark):
        trades.rebuild(spark, store, tables.read(spark, "gold_gap_signals"))

    def refresh(appended: DataFrame, epoch_id: int) -> None:
        tables.refresh(spark, store, appended, f"epoch={epoch_id}")
        if trades is not None:
            trades.refresh(spark, store, tables.read(spark, "gold_gap_signals"), appended)

    stream_ingest(spark, table_path(tables_dir, "landed_bars"), store, f"{root}/checkpoint", refresh)
    return tables


def stream_gold_gap_signals(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep the daily gap table current while landed bars stream in; returns the table at the end."""
    return _stream_with_tables(spark, tables_dir, out_root or run_dir(spark, "stream-gold")).read(spark, "gold_gap_signals")


def stream_scan_signals(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep each symbol's latest signal current while landed bars stream in; returns the signals."""
    return _stream_with_tables(spark, tables_dir, out_root or run_dir(spark, "stream-signals")).read(spark, "signals")


def stream_trade_exits(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Follow every signal's trade while landed bars stream in; returns the trades at the end."""
    root = out_root or run_dir(spark, "stream-trades")
    trades = TradeTable(f"{root}/tables")
    _stream_with_tables(spark, tables_dir, root, trades)
    return trades.read(spark)
