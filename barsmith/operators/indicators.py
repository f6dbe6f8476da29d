"""Rolling bar indicators per symbol.

Frames count rows (bars), not time, run across days and nights, and have no
warm-up: the first bar's average is its own value. Symbols never affect each
other. Windows run over a symbol's series cut into chunks of consecutive bars
(see :mod:`barsmith.operators.series`), so a long or heavily traded series is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import round2, safe_div
from barsmith.functions.time import utc_date
from barsmith.operators import series
from barsmith.sources.workspace import shared_dir


def by_bar(order: tuple[str, ...] = ("ts",)):
    """Window over a symbol's bars in time order (unchunked)."""
    return Window.partitionBy("symbol").orderBy(*order)


def frame(n: int, window=None):
    """The bar and up to ``n - 1`` previous bars of the same series."""
    return (window if window is not None else by_bar()).rowsBetween(-(n - 1), 0)


def sma(n: int = 20, window=None) -> Column:
    """Mean close of the last ``n`` bars, NULLs skipped."""
    return F.avg("close").over(frame(n, window))


def volume_ma(n: int = 20, window=None) -> Column:
    """Mean volume of the last ``n`` bars, NULLs skipped."""
    return F.avg("volume").over(frame(n, window))


def rolling_vwap(n: int = 20, window=None) -> Column:
    """Volume-weighted mean close of the last ``n`` bars; NULL when the volume sum is 0 or NULL."""
    w = frame(n, window)
    return safe_div(F.sum(F.col("close") * F.col("volume")).over(w), F.sum("volume").over(w))


def hybrid_vma(n: int = 20, window=None) -> Column:
    """Rolling VWAP, or the rolling SMA when the frame has no volume; rounded to 2 places."""
    return round2(F.coalesce(rolling_vwap(n, window), sma(n, window)))


def cumulative_volume(bars: DataFrame, date_col: Column | None = None, name: str = "daily_cumulative_vol") -> DataFrame:
    """Running volume of each symbol that resets at each date of ``date_col``.

    ``date_col`` defaults to the bar's UTC date. NULL volumes are skipped; the
    running value is NULL only while every volume so far that day is NULL.
    """
    day = date_col if date_col is not None else utc_date(F.col("ts"))
    w = Window.partitionBy("symbol", "_day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return bars.withColumn("_day", day).withColumn(name, F.sum("volume").over(w)).drop("_day")


def silver_indicators(bars: DataFrame, n: int = 20) -> DataFrame:
    """The indicator table: 20-bar SMA, volume MA, VWAP, UTC-daily running volume, ``ema_20``.

    ``ema_20`` equals the bar's close, as the table has always stored it; see
    :func:`with_true_ema` for a real exponential average. The running volume is
    a window within (symbol, UTC day); the rolling frames run over the chunked
    series.
    """
    daily = Window.partitionBy("symbol", series.DAY).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    typed = series.with_position(bars).select(
        "symbol",
        "ts",
        series.DAY,
        series.POSITION,
        F.col("open").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("close").cast("double").alias("close"),
        F.col("volume").cast("long").alias("volume"),
    )
    with_daily = typed.withColumn("daily_cumulative_vol", F.sum("volume").over(daily))
    w = series.along_series()
    out = series.chunked(with_daily, n - 1).select(
        "*",
        sma(n, w).alias(f"sma_{n}"),
        volume_ma(n, w).alias(f"vol_ma_{n}"),
        rolling_vwap(n, w).alias(f"vwap_{n}"),
        F.col("close").alias("ema_20"),
    )
    return series.drop_helpers(series.own_rows(out)).select(
        "symbol", "ts", "open", "high", "low", "close", "volume",
        f"sma_{n}", f"vol_ma_{n}", f"vwap_{n}", "daily_cumulative_vol", "ema_20",
    )


def long_rolling(bars: DataFrame, n: int = 1560) -> DataFrame:
    """Average close, close-times-volume sum and volume sum over the last ``n`` bars.

    A frame of 1,560 rows costs Spark work proportional to its width for every
    row, so each frame sum is the difference of two running sums: the running
    sum at this bar minus the running sum ``n`` bars earlier. The running sums
    restart in every chunk, whose lead-in holds the ``n`` bars before it.
    Counts of non-NULL terms are differenced the same way, so NULLs are skipped
    and a frame with no terms gives NULL. Volume sums stay exact in 64-bit
    integers.
    """
    cols = bars.columns
    w = series.along_series()
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    terms = {"c": F.col("close"), "v": F.col("volume"), "p": F.col("close") * F.col("volume")}
    step1 = series.chunked(bars, n).select(
        "*",
        *[F.sum(F.coalesce(t, F.lit(0))).over(run).alias(f"_s{k}") for k, t in terms.items()],
        *[F.count(t).over(run).alias(f"_n{k}") for k, t in terms.items()],
    )

    def frame_sum(k: str) -> Column:
        return F.col(f"_s{k}") - F.coalesce(F.lag(f"_s{k}", n).over(w), F.lit(0))

    def frame_count(k: str) -> Column:
        return F.col(f"_n{k}") - F.coalesce(F.lag(f"_n{k}", n).over(w), F.lit(0))

    def some(k: str) -> Column:
        return frame_count(k) > 0

    out = step1.select(
        *cols,
        series.LEAD_IN,
        series.CHUNK,
        F.when(some("c"), frame_sum("c") / frame_count("c")).alias(f"sma_{n}"),
        F.when(some("p"), frame_sum("p")).alias(f"weighted_sum_{n}"),
        F.when(some("v"), frame_sum("v")).cast("long").alias(f"total_vol_{n}"),
    )
    out = series.own_rows(out).withColumn(
        f"vwap_{n}", safe_div(F.col(f"weighted_sum_{n}"), F.col(f"total_vol_{n}"))
    )
    return out


# Width of the chunks the exponential average is scanned in, in microseconds.
EMA_CHUNK_MICROS = 3600 * 1_000_000
# Steps that are composed at once, and levels of such groups: enough for two million hours.
EMA_GROUP, EMA_LEVELS = 128, 3


def _carry(steps: DataFrame, first: DataFrame, levels: int) -> DataFrame:
    """The value that each step starts from: (symbol, unit, start).

    A step turns a value ``v`` into ``keep * v + add``, and steps in a row make one step of
    the same form. So groups of steps are composed, the starts of the groups are found in
    the same way, and each step then starts from what its group's earlier steps make of that.
    """
    top = levels == 1
    group = F.lit(0).cast("long") if top else F.floor(F.col("unit") / F.lit(EMA_GROUP))
    none = F.array().cast("array<struct<unit:bigint,keep:double,add:double>>")
    start = F.struct(F.lit(1.0).alias("keep"), F.lit(0.0).alias("add"), none.alias("before"))

    def follow(done: Column, step: Column) -> Column:
        here = F.struct(step["unit"].alias("unit"), done["keep"].alias("keep"), done["add"].alias("add"))
        return F.struct(
            (done["keep"] * step["keep"]).alias("keep"),
            (step["keep"] * done["add"] + step["add"]).alias("add"),
            F.concat(done["before"], F.array(here)).alias("before"),
        )

    in_order = F.array_sort(F.collect_list(F.struct("unit", "keep", "add")))
    groups = steps.groupBy("symbol", group.alias("group")).agg(in_order.alias("steps")).select(
        "symbol", "group", F.aggregate("steps", start, follow).alias("all")
    )
    if top:
        starts = groups.join(first, "symbol")
    else:
        whole = groups.select("symbol", F.col("group").alias("unit"), "all.keep", "all.add")
        starts = groups.join(_carry(whole, first, levels - 1).withColumnRenamed("unit", "group"), ["symbol", "group"])
    each = starts.select("symbol", "start", F.explode("all.before").alias("b"))
    return each.select("symbol", "b.unit", (F.col("b.keep") * F.col("start") + F.col("b.add")).alias("start"))


def ema(bars: DataFrame, span: int = 20, value: str = "close", name: str = "ema_20") -> DataFrame:
    """True exponential moving average of ``value`` per symbol.

    ``a = 2 / (span + 1)``; the first non-NULL value seeds the average, each
    later bar gives ``a * value + (1 - a) * previous``, and a NULL value keeps
    the previous average. Bars before the first value get NULL.

    The recurrence is linear, so it runs as a tree-shaped scan in which no task
    holds more than one symbol-hour of bars, or a group of 128 steps:

    1. within each (symbol, hour) chunk, with ``n`` the running count of values
       and ``k = 1 - a``, the chunk's own recurrence started from zero is
       ``L = a * k^n * sum(k^-n_j * x_j)``, two running windows
       (``k^-n_j`` stays below 4 for twelve five-minute bars, so the sum is
       numerically stable);
    2. each chunk is one linear step, and the steps before it are composed group
       by group; the very first value starts from itself;
    3. each bar's average is ``k^n * start + L``.
    """
    alpha = 2.0 / (span + 1)
    keep = 1.0 - alpha
    x = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    chunk = F.floor(F.unix_micros(F.col("ts")) / F.lit(EMA_CHUNK_MICROS))
    run = Window.partitionBy("symbol", "_chunk").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    step = (
        bars.select("*", x.alias("_x"), chunk.alias("_chunk"))
        .withColumn("_n", F.count("_x").over(run))
        .withColumn("_t", F.sum(F.pow(F.lit(keep), -F.col("_n")) * F.col("_x")).over(run))
        .withColumn("_L", F.coalesce(F.lit(alpha) * F.pow(F.lit(keep), F.col("_n")) * F.col("_t"), F.lit(0.0)))
    )
    valued = F.when(F.col("_x").isNotNull(), F.col("ts"))
    chunks = step.groupBy("symbol", F.col("_chunk").alias("unit")).agg(
        F.max_by("_L", "ts").alias("add"),
        F.pow(F.lit(keep), F.max("_n")).alias("keep"),
        F.min(valued).alias("_since"),
        F.min_by("_x", valued).alias("_first"),
    )
    shared_dir(bars.sparkSession)
    chunks = chunks.checkpoint()  # every level of the scan starts from these rows, which are few
    first = chunks.groupBy("symbol").agg(F.min_by("_first", "_since").alias("start"), F.min("_since").alias("_since"))
    starts = _carry(chunks.select("symbol", "unit", "keep", "add"), first.select("symbol", "start"), EMA_LEVELS)
    placed = starts.join(first.select("symbol", "_since"), "symbol").withColumnRenamed("unit", "_chunk")
    avg = F.when(F.col("ts") >= F.col("_since"), F.pow(F.lit(keep), F.col("_n")) * F.col("start") + F.col("_L"))
    return step.join(placed, ["symbol", "_chunk"], "left").select(*[step[c] for c in bars.columns], avg.alias(name))


def with_true_ema(silver: DataFrame, span: int = 20) -> DataFrame:
    """Replace ``ema_20`` of the indicator table with the true exponential average."""
    cols = silver.columns
    return ema(silver.drop("ema_20"), span).select(*cols)
