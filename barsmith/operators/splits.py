"""Prices in today's shares: bars stored before a share split, adjusted by it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.bars import VERSION_ORDER, best_version, clean_prices
from barsmith.sources.schemas import PRICE_COLUMNS


def share_splits(landed: DataFrame) -> DataFrame:
    """Each symbol's splits, one per time: new shares per old one, as last reported."""
    reported = landed.filter((F.col("stock_splits") > 0) & (F.col("stock_splits") < float("inf")))
    per_time = reported.groupBy("symbol", "datetime").agg(F.max(F.struct("fetched_at", "stock_splits"))["stock_splits"].alias("ratio"))
    return per_time.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("datetime", "ratio"))).alias("splits"))


def split_adjusted_bars(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """One bar per symbol and time over both tables, the one fetched last, in today's shares.

    A bar's prices are in the shares of its fetch time, so only later splits adjust it, or
    all of them if that time is unknown. ``factor`` is the product of their ratios.
    """
    values = [*PRICE_COLUMNS, "volume"]
    rows = landed.select("symbol", F.col("datetime").alias("ts"), F.col("fetched_at").alias("fetched"), *values).unionByName(
        stored.select("symbol", F.col("DATETIME").alias("ts"), F.coalesce("LOAD_TIME", "EXTRACTED_AT").alias("fetched"),
                      *[F.col(c.upper()).alias(c) for c in values])
    )
    bars = best_version(clean_prices(rows), ["symbol", "ts"], ["fetched", *VERSION_ORDER])
    later = F.filter("splits", lambda split: F.col("fetched").isNull() | (split["datetime"] > F.col("fetched")))
    factor = F.aggregate(later, F.lit(1.0), lambda product, split: product * split["ratio"])
    adjusted = bars.join(share_splits(landed), "symbol", "left").withColumn("factor", F.coalesce(factor, F.lit(1.0)))
    return adjusted.select(
        "symbol",
        "ts",
        *[(F.col(c) / F.col("factor")).alias(c) for c in PRICE_COLUMNS],
        F.when(F.col("factor") == 1, F.col("volume")).otherwise(F.floor(F.col("volume") * F.col("factor") + 0.5)).alias("volume"),
        "factor",
    )
