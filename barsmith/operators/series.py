"""A symbol's bar series cut into fixed-size chunks of consecutive bars.

Windows along a series (rolling frames, the previous bar, running sums) are
evaluated per (symbol, chunk) instead of per symbol, so a symbol holding a
large share of all bars is spread over many tasks. Each chunk also receives
copies of the last ``lookback`` bars of the chunk before it (its lead-in), so
a frame reaching back ``lookback`` bars gives exactly the result of a window
over the whole series. Lead-in rows are dropped after the window.

Each bar's position in its series is found without a per-symbol window: a row
number within (symbol, UTC day), plus the number of the symbol's bars on
earlier days, which comes from a running sum over the small per-day table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import utc_date
from barsmith.operators.bars import VERSION_ORDER, typed_bars

# Bars per chunk. Lead-ins must be shorter than a chunk.
CHUNK_BARS = 16_384

POSITION = "_g"
CHUNK = "_chunk"
LEAD_IN = "_lead_in"
DAY = "_day"


def with_position(bars: DataFrame) -> DataFrame:
    """Add ``_g``, the 0-based position of each bar in its symbol's series ordered by ``ts``.

    ``bars`` must hold one row per (symbol, ts).
    """
    if POSITION in bars.columns:
        return bars
    ranked = bars.withColumn(DAY, utc_date(F.col("ts")))
    return _positioned(ranked, ranked.groupBy("symbol", DAY).agg(F.count(F.lit(1)).alias("_n")))


def _positioned(bars: DataFrame, days: DataFrame) -> DataFrame:
    """A bar's position: its row number within the day, plus the bars of earlier days (``_n`` in ``days``)."""
    ranked = bars.withColumn("_rn", F.row_number().over(Window.partitionBy("symbol", DAY).orderBy("ts")) - 1)
    earlier = Window.partitionBy("symbol").orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("symbol", DAY, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (
        ranked.join(offsets, ["symbol", DAY])
        .withColumn(POSITION, F.col("_off") + F.col("_rn"))
        .drop("_off", "_rn")
    )


def numbered_bars(stored: DataFrame) -> DataFrame:
    """Canonical bars with their position in the series, from the stored table.

    The same rows as ``canonical_bars``. Here the best version of a bar is the first of its
    time in an order that also numbers the bars, so one shuffle and one sort do both.
    """
    versions = typed_bars(stored).withColumn(DAY, utc_date(F.col("ts")))
    best_first = [F.col(c).desc_nulls_last() for c in VERSION_ORDER]
    in_order = Window.partitionBy("symbol", DAY).orderBy("ts", *best_first)
    bars = versions.withColumn("_before", F.lag("ts").over(in_order)).filter(~F.col("ts").eqNullSafe(F.col("_before")))
    times = versions.select("symbol", DAY, "ts").distinct()
    return _positioned(bars.drop("_before"), times.groupBy("symbol", DAY).agg(F.count(F.lit(1)).alias("_n")))


def chunked(bars: DataFrame, lookback: int) -> DataFrame:
    """Assign bars to chunks and copy each chunk's last ``lookback`` bars into the next one.

    Adds ``_chunk`` and ``_lead_in`` (True on the copies).
    """
    if lookback >= CHUNK_BARS:
        raise ValueError(f"lookback {lookback} must be below the chunk size {CHUNK_BARS}")
    b = with_position(bars)
    chunk = F.floor(F.col(POSITION) / F.lit(CHUNK_BARS))
    spills = (F.col(POSITION) % F.lit(CHUNK_BARS)) >= F.lit(CHUNK_BARS - lookback) if lookback > 0 else F.lit(False)
    copies = F.explode(F.when(spills, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    return (
        b.withColumn("_k", copies)
        .withColumn(CHUNK, chunk + F.col("_k"))
        .withColumn(LEAD_IN, F.col("_k") == 1)
        .drop("_k")
    )


def along_series():
    """Window along a chunked series, in bar order."""
    return Window.partitionBy("symbol", CHUNK).orderBy(POSITION)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the lead-in copies and the chunk helper columns."""
    return df.filter(~F.col(LEAD_IN)).drop(CHUNK, LEAD_IN)


def pruned(bars: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the bars, and their position if it is known."""
    return bars.select(*columns, *[c for c in (POSITION, DAY) if c in bars.columns])


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(POSITION, DAY, CHUNK, LEAD_IN)
