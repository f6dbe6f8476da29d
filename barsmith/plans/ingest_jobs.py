"""Ingest jobs: move landed vendor fetches into the stored bar table.

A job's rows become part of the store when its run is committed, after they are all
written. A stopped job has changed nothing, and a rerun reaches the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.time import utc_date
from barsmith.operators import coverage, ingest, splits
from barsmith.operators.bars import canonical_bars
from barsmith.sources.schemas import APPENDED
from barsmith.sources.named_tables import create_namespace, reload_table
from barsmith.sources.store import PARTITION, BarStore, conform_stored
from barsmith.sources.text_feed import read_text_feed, set_aside
from barsmith.sources.tables import read_landed, read_stored, read_watchlist, table_path
from barsmith.sources.workspace import run_dir, stored


def ingest_into_store(spark: SparkSession, landed: DataFrame, store: BarStore,
                      now: dt.datetime | Column | None = None) -> DataFrame:
    """Append the new bars of ``landed`` to ``store``; returns the appended rows.

    New bars are those strictly after each symbol's mark, one version per key.
    Running it again over the same input appends nothing.
    """
    run = store.append(ingest.ingest_batch(landed, store.marks(spark), now), by_time=True)
    return store.read_run(spark, run).select(*APPENDED.fieldNames())


def ingest_text_feed(spark: SparkSession, path: str, store: BarStore, quarantine: str, run: str, fmt: str = "json",
                     now: dt.datetime | Column | None = None) -> DataFrame:
    """Ingest a feed of text files: new bars go to ``store``, unreadable lines to the ``quarantine`` table.

    ``run`` names the delivery. Running it again adds nothing to either table. Returns one
    row per line, as :func:`~barsmith.sources.text_feed.read_text_feed` does.
    """
    feed = stored(read_text_feed(spark, path, fmt), "feed")  # files that arrive from here on wait for the next run
    set_aside(feed, quarantine, run)
    ingest_into_store(spark, feed.filter(F.col("reason").isNull()), store, now)
    return feed


def merge_into_store(spark: SparkSession, landed: DataFrame, store: BarStore, legacy: DataFrame | None = None,
                     now: dt.datetime | Column | None = None) -> None:
    """Upsert the vendor's latest version of each landed bar into ``store``.

    Only the bar dates that the landed rows touch are read and rewritten. A store without
    any run yet adopts the ``legacy`` bars in the same write: one row per key, EXTRACTED_AT
    folded into LOAD_TIME. Bars that already equal the latest version keep their load
    time, so merging the same rows again changes nothing.
    """
    if legacy is not None and not store.exists(spark):
        known = conform_stored(ingest.stored_rows(legacy))
    else:
        days = landed.select(utc_date(F.col("datetime")).alias(PARTITION)).distinct()
        known = store.read_own(spark).join(days, PARTITION, "left_semi")
    store.replace_days(ingest.merge_revisions(known, landed, now))


# --- jobs over a folder of tables -------------------------------------------


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored bar time per symbol."""
    return ingest.high_water_marks(read_stored(spark, tables_dir))


def load_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows an incremental run may consider: from the mark on, or the look-back window."""
    marks = ingest.high_water_marks(read_stored(spark, tables_dir))
    return ingest.load_window(read_landed(spark, tables_dir), marks, read_watchlist(spark, tables_dir))


def new_bars_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows strictly newer than their symbol's stored maximum."""
    marks = ingest.high_water_marks(read_stored(spark, tables_dir))
    return ingest.new_bars_only(read_landed(spark, tables_dir), marks)


def unique_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candidate bar per symbol and time, excluding keys already stored."""
    return ingest.unique_bars(read_landed(spark, tables_dir), read_stored(spark, tables_dir))


def conform_feed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed in the stored bar layout with one load time."""
    return ingest.conform_feed(read_landed(spark, tables_dir))


def batch_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed fetch: first and last close and the percent move."""
    return ingest.batch_move(read_landed(spark, tables_dir))


def landed_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed fetch: repeated, blank, inverted and late rows."""
    return ingest.landed_quality_checks(read_landed(spark, tables_dir))


def dropped_bar_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and reason, landed rows an ingest run does not store."""
    return ingest.dropped_bar_audit(read_landed(spark, tables_dir), read_stored(spark, tables_dir))


def stored_bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars the vendor later revised."""
    bars = canonical_bars(read_stored(spark, tables_dir))
    return ingest.stored_bar_revisions(read_landed(spark, tables_dir), bars)


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followed symbols with their last fetch, last bar and missed trading dates."""
    return coverage.watchlist_coverage(read_watchlist(spark, tables_dir), read_landed(spark, tables_dir), read_stored(spark, tables_dir))


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in the history of followed symbols, with the range to request for each."""
    return coverage.backfill_plan(read_watchlist(spark, tables_dir), read_landed(spark, tables_dir), read_stored(spark, tables_dir))


def split_adjusted_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bars, landed and stored, in today's shares."""
    return splits.split_adjusted_bars(read_landed(spark, tables_dir), read_stored(spark, tables_dir))


def migrate_stored_bars(spark: SparkSession, tables_dir: str, namespace: str = "bars",
                        table: str = "stored_bars") -> DataFrame:
    """Move the legacy stored bars into a managed table: one row per bar, one load time.

    The given table stays as it is. Running the job again reloads the managed table.
    """
    create_namespace(spark, namespace, run_dir(spark, namespace))
    bars = ingest.stored_rows(read_stored(spark, tables_dir)).select(*APPENDED.fieldNames())
    return reload_table(bars, f"{namespace}.{table}")


def ingest_landed_bars(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append the landed bars newer than each symbol's mark to a store continuing the stored table.

    The store lives under ``store_root`` (default: a fresh folder in the shared
    folder) and reads the given stored table as its starting snapshot.
    Returns the appended rows.
    """
    root = store_root or run_dir(spark, "ingest")
    store = BarStore(f"{root}/store", (table_path(tables_dir, "bronze_bars"),))
    return ingest_into_store(spark, read_landed(spark, tables_dir), store)


def merge_landed_revisions(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Adopt the stored table into a date-partitioned store, merge the landed revisions, return the table."""
    root = store_root or run_dir(spark, "merge")
    store = BarStore(f"{root}/store")
    merge_into_store(spark, read_landed(spark, tables_dir), store, read_stored(spark, tables_dir))
    return store.read(spark).select("symbol", "DATETIME", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME", "LOAD_TIME")
