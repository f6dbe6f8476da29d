"""Keep the trades of the gap strategy current while bars stream in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import trades
from barsmith.operators.bars import canonical_bars, localize, typed_bars
from barsmith.sources.schemas import TRADES
from barsmith.sources.sinks import path_exists, write_marker
from barsmith.sources.store import BarStore
from barsmith.streaming.gap_tables import earlier_rows


@dataclass(frozen=True)
class TradeTable:
    """One trade per symbol and signal day, in a folder per trading date.

    Bars arrive in order of time for each symbol, so new ones change no trade of a day
    before them, and a day's entry is fixed by its first bar. Only the days from the
    earliest new bar on are written again, and none of them ever loses a trade.
    """

    root: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TRADES).parquet(f"{self.root}/trades").select(*TRADES.fieldNames())

    def exists(self, spark: SparkSession) -> bool:
        """Whether a first build was completed."""
        return path_exists(spark, f"{self.root}/_trades_built")

    def _write(self, bars: DataFrame, gold: DataFrame, overwrite: str) -> None:
        rows = trades.gap_trades(bars, gold).select(*TRADES.fieldNames()).hint("rebalance", "trading_date")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite)
        writer.partitionBy("trading_date").parquet(f"{self.root}/trades")

    def rebuild(self, spark: SparkSession, store: BarStore, gold: DataFrame) -> None:
        """Build the table from every stored bar."""
        self._write(canonical_bars(store.read(spark)), gold, "static")
        write_marker(spark, f"{self.root}/_trades_built")

    def refresh(self, spark: SparkSession, store: BarStore, gold: DataFrame, appended: DataFrame) -> None:
        """Recompute the trades of the days that the ``appended`` stored rows reach; ``gold`` already knows them."""
        days = localize(appended.select(F.col("DATETIME").alias("ts")))
        first = days.agg(F.min("trading_date")).first()[0]
        if first is None:
            return
        bars = canonical_bars(earlier_rows(spark, store, appended)).unionByName(typed_bars(appended))
        self._write(bars, gold.filter(F.col("trading_date") >= F.lit(first)), "dynamic")
