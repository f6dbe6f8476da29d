"""Shared loading for jobs that read a folder of bar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.bars import canonical_bars
from barsmith.operators.series import numbered_bars
from barsmith.sources.tables import read_landed, read_stored, read_watchlist


def stored_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical bars (one per symbol and time) of the stored bar table."""
    return canonical_bars(read_stored(spark, tables_dir))


def stored_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical bars with their positions, for windows along each symbol's series."""
    return numbered_bars(read_stored(spark, tables_dir))


__all__ = ["read_landed", "read_stored", "read_watchlist", "stored_bars", "stored_series"]
