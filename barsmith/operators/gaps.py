"""Bar-to-bar gaps and how much of each gap closed at a later horizon.

The previous bar is the previous row of the same symbol ordered by time,
across days and nights. The outcome study compares each significant gap with
the same symbol's bar a fixed wall-clock interval later, found with a RANGE
window over local wall time within (symbol, local day), the next day's first
bars copied in, so the lookup needs no join and no group larger than a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import neg_round2, pct, round2, safe_div
from barsmith.functions.time import Session, local_wall_time, seconds_of_day, to_seconds
from barsmith.operators import series
from barsmith.operators.indicators import hybrid_vma, long_rolling

FULL_FILL = "FULL FILL"
PARTIAL_FILL = "PARTIAL FILL"
FAILED = "FAILED"

# Frames wider than this use running-sum differences instead of a sliding frame.
WIDE_FRAME = 200


def prev_bar_close(bars: DataFrame) -> DataFrame:
    """Add ``prev_close``: close of the symbol's previous bar; NULL on its first bar.

    Runs over the chunked series; the series position columns are kept for
    later series windows.
    """
    out = series.chunked(bars, 1).withColumn("prev_close", F.lag("close").over(series.along_series()))
    return series.own_rows(out)


def bar_gap(bars: DataFrame) -> DataFrame:
    """Percent gap of each bar's open over the previous close, positive meaning up."""
    b = prev_bar_close(bars)
    return b.withColumn("gap_pct", pct(F.col("open") - F.col("prev_close"), F.col("prev_close")))


def reversion_gap(bars: DataFrame) -> DataFrame:
    """``gap_size`` and ``gap_pct`` against the previous close, rounded to 2 places and negated.

    Positive means the bar opened *below* the previous close (a gap that
    reverts upward). Needs ``prev_close``.
    """
    diff = F.col("open") - F.col("prev_close")
    return bars.withColumn("gap_size", neg_round2(diff)).withColumn(
        "gap_pct", neg_round2(safe_div(diff, F.col("prev_close")) * F.lit(100))
    )


def bar_gap_view(bars: DataFrame, n: int = 20, session: Session = Session()) -> DataFrame:
    """Per bar: rounded previous close, hybrid average, and the sign-inverted gap.

    ``gap_size = -round2(open - prev)`` and ``gap_pct = -round2(gap / prev * 100)``,
    so a positive value means the bar opened *below* the previous close.
    ``hybrid_vma_20`` is the ``n``-bar VWAP, or the ``n``-bar SMA when the frame
    has no volume, rounded; it keeps its name whatever ``n`` is.
    """
    base = series.pruned(bars, "symbol", "ts", "open", "close", "volume")
    if n > WIDE_FRAME:
        wide = long_rolling(prev_bar_close(base), n)
        step = wide.withColumn("hybrid_vma_20", round2(F.coalesce(F.col(f"vwap_{n}"), F.col(f"sma_{n}"))))
    else:
        w = series.along_series()
        chunks = series.chunked(base, n - 1)
        step = series.own_rows(
            chunks.withColumn("prev_close", F.lag("close").over(w)).withColumn("hybrid_vma_20", hybrid_vma(n, w))
        )
    step = step.withColumn("local_time", local_wall_time(F.col("ts"), session.tz))
    return reversion_gap(step).select(
        "symbol",
        "ts",
        "local_time",
        "open",
        "close",
        round2(F.col("prev_close")).alias("prev_candle_close"),
        "hybrid_vma_20",
        "gap_size",
        "gap_pct",
    )


def significant_gaps(view: DataFrame, min_abs_pct: float = 0.5) -> DataFrame:
    """Bar-gap rows whose rounded absolute gap exceeds ``min_abs_pct`` percent."""
    return view.filter(F.abs(F.col("gap_pct")) > F.lit(min_abs_pct))


def wall_micros(wall: Column) -> Column:
    """Microseconds of a zone-less wall-clock timestamp since 1970-01-01 00:00 (no zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall)


DAY_MICROS = 86_400 * 1_000_000


def prices_at_horizons(view: DataFrame, horizons_minutes: tuple[int, ...]) -> DataFrame:
    """Attach ``later_close_<m>`` and ``_has_later_<m>`` for each horizon of ``m`` minutes.

    ``later_close_<m>`` is the close of the same symbol's bar exactly ``m``
    minutes later in wall time. A RANGE frame over local wall-clock
    microseconds finds it without a join. Windows run per (symbol, local day);
    bars in the first hours of a day (up to the longest horizon) are also
    copied into the previous day, where gaps late in the evening look for
    them. ``_has_later_<m>`` tells whether such a bar exists (its close may
    still be NULL). If local time repeats (the autumn clock change), the later
    instant's close is used.
    """
    longest = max(horizons_minutes) * 60 * 1_000_000
    if not (0 < min(horizons_minutes) and longest < DAY_MICROS):
        raise ValueError("horizons must be between 0 and 24 hours")
    wall = wall_micros(F.col("local_time"))
    day = F.floor(wall / F.lit(DAY_MICROS))
    early = wall - day * F.lit(DAY_MICROS) < F.lit(longest)
    copies = F.explode(F.when(early, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    out = view.withColumn("_wall", wall).withColumn("_k", copies).withColumn("_lday", day - F.col("_k"))
    for m in horizons_minutes:
        h = m * 60 * 1_000_000
        w = Window.partitionBy("symbol", "_lday").orderBy("_wall").rangeBetween(h, h)
        out = out.withColumn(f"later_close_{m}", F.max_by("close", "ts").over(w)).withColumn(
            f"_has_later_{m}", F.count(F.lit(1)).over(w) > 0
        )
    return out.filter(F.col("_k") == 0).drop("_wall", "_k", "_lday")


def price_at_horizon(view: DataFrame, horizon_minutes: int = 60) -> DataFrame:
    """Attach ``later_close`` (and ``_has_later``) for one horizon; see :func:`prices_at_horizons`."""
    m = horizon_minutes
    return (
        prices_at_horizons(view, (m,))
        .withColumnRenamed(f"later_close_{m}", "later_close")
        .withColumnRenamed(f"_has_later_{m}", "_has_later")
    )


def fill_ratio(checkpoints: DataFrame) -> DataFrame:
    """``fill_ratio = (open - later_close) / (open - target)`` and ``pct_of_gap_filled``, not clamped.

    The target is the rounded previous close; the ratio is NULL when the open
    equals it.
    """
    ratio = safe_div(F.col("open") - F.col("later_close"), F.col("open") - F.col("prev_candle_close"))
    return checkpoints.withColumn("fill_ratio", ratio).withColumn("pct_of_gap_filled", F.col("fill_ratio") * F.lit(100))


def fill_outcome(checkpoints: DataFrame) -> DataFrame:
    """Fill ratio and its outcome class: full at 1 or more, partial above 0, else failed (NULL included)."""
    result = (
        F.when(F.col("fill_ratio") >= 1, F.lit(FULL_FILL))
        .when(F.col("fill_ratio") > 0, F.lit(PARTIAL_FILL))
        .otherwise(F.lit(FAILED))
    )
    return fill_ratio(checkpoints).withColumn("result", result)


def class_counts(outcomes: DataFrame, by: str = "result") -> DataFrame:
    """Per symbol and class: ``gaps`` and ``share_pct``, the class's rounded percentage.

    One aggregation to (symbol, class) rows, then a symbol total over that
    small table.
    """
    per_class = outcomes.groupBy("symbol", by).agg(F.count(F.lit(1)).alias("gaps"))
    total = F.sum("gaps").over(Window.partitionBy("symbol"))
    return per_class.withColumn("share_pct", round2(F.col("gaps") * F.lit(100) / total))


def category_share(outcomes: DataFrame) -> DataFrame:
    """Add ``category_percentage``: the share of the row's outcome class in its symbol's rows.

    The shares are a table of symbols x classes rows; joining it back lets
    adaptive execution broadcast it, so outcome rows are never grouped by symbol.
    """
    shares = class_counts(outcomes).select("symbol", "result", F.col("share_pct").alias("category_percentage"))
    return outcomes.join(shares, ["symbol", "result"], "left")


def gap_outcomes(
    bars: DataFrame,
    horizon_minutes: int = 60,
    min_abs_pct: float = 0.5,
    at: str | None = None,
    session: Session = Session(),
) -> DataFrame:
    """How much of each significant bar gap closed ``horizon`` later, classed full, partial or failed.

    ``at`` keeps only gaps at one local time of day, e.g. the 04:00 pre-market bar.
    """
    view = price_at_horizon(bar_gap_view(bars, session=session), horizon_minutes)
    gaps = significant_gaps(view, min_abs_pct).filter(F.col("_has_later"))
    if at is not None:
        gaps = gaps.filter(seconds_of_day(F.col("local_time")) == F.lit(to_seconds(at)))
    return fill_outcome(gaps).select(
        "symbol", F.col("local_time").alias("gap_time"), "gap_pct", "pct_of_gap_filled", "result"
    )


def gap_outcome_view(bars: DataFrame, **options) -> DataFrame:
    """:func:`gap_outcomes` with the share of each row's class among its symbol's rows."""
    return category_share(gap_outcomes(bars, **options)).select(
        "symbol", "gap_time", "gap_pct", "pct_of_gap_filled", "result", "category_percentage"
    )


def fill_rate(df: DataFrame, filled: Column, by: tuple[str, ...] = (), threshold: float = 70.0, count_name: str = "days") -> DataFrame:
    """Share of rows that filled per symbol (and ``by``), and whether it reaches ``threshold`` percent."""
    out = df.groupBy("symbol", *by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if(filled).alias("filled"),
    )
    rate = F.col("filled") * F.lit(100) / F.col(count_name)
    return out.withColumn("fill_rate_pct", rate.cast("double")).withColumn(
        "meets_target", F.col("fill_rate_pct") >= F.lit(threshold)
    )


# Overnight gap size buckets in absolute percent: [lower, upper) with the label shown.
GAP_SIZE_BUCKETS = ((0.0, 1.0, "0-1%"), (1.0, 2.0, "1-2%"), (2.0, 5.0, "2-5%"), (5.0, None, "5%+"))


def gap_size_bucket(pct_col: Column) -> Column:
    """Label of the absolute-percent bucket a gap falls in; NULL for a NULL gap."""
    size = F.abs(pct_col)
    out = None
    for lo, hi, label in GAP_SIZE_BUCKETS:
        cond = size >= lo if hi is None else (size >= lo) & (size < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def gap_streaks(gold: DataFrame) -> DataFrame:
    """Runs of consecutive overnight gaps in the same direction per symbol.

    Direction is UP for a positive gap, DOWN for a negative one; a zero gap
    ends a run and starts none. Consecutive means adjacent gap days of the
    symbol. Each run reports its first and last day, its length, how many of
    its gaps filled, and whether the next gap day's gap filled.
    """
    by_day = Window.partitionBy("symbol").orderBy("trading_date")
    direction = F.when(F.col("gap_value") > 0, F.lit("UP")).when(F.col("gap_value") < 0, F.lit("DOWN"))
    marked = gold.select(
        "symbol",
        "trading_date",
        "gap_filled_flag",
        direction.alias("direction"),
        F.row_number().over(by_day).alias("_i"),
        F.lead("gap_filled_flag").over(by_day).alias("_next_filled"),
    )
    runs = marked.filter(F.col("direction").isNotNull()).withColumn(
        "_run", F.col("_i") - F.row_number().over(Window.partitionBy("symbol", "direction").orderBy("trading_date"))
    )
    return runs.groupBy("symbol", "direction", "_run").agg(
        F.min("trading_date").alias("start_date"),
        F.max("trading_date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("gap_filled_flag").cast("long").alias("filled"),
        F.max_by("_next_filled", "trading_date").alias("next_gap_filled"),
    ).drop("_run")


# Horizons of the fill curve, in minutes after the gap bar starts.
CURVE_HORIZONS = (15, 30, 60, 120)


def fill_rate_by_horizon(bars: DataFrame, horizons_minutes: tuple[int, ...] = CURVE_HORIZONS,
                         min_abs_pct: float = 0.5, threshold: float = 70.0,
                         session: Session = Session()) -> DataFrame:
    """Per symbol and horizon: significant bar gaps with a bar that much later, and the share that filled.

    A gap counts at a horizon when the same symbol has a bar exactly that many
    minutes later; it filled (fully or partly) when ``fill_ratio > 0`` there,
    with the ratio as in :func:`fill_outcome`. All horizons come from one pass.
    """
    view = prices_at_horizons(bar_gap_view(bars, session=session), horizons_minutes)
    gaps = significant_gaps(view, min_abs_pct)
    target = F.col("prev_candle_close")
    per_horizon = []
    for m in horizons_minutes:
        ratio = safe_div(F.col("open") - F.col(f"later_close_{m}"), F.col("open") - target)
        per_horizon.append(
            F.struct(
                F.lit(m).alias("horizon_minutes"),
                F.col(f"_has_later_{m}").alias("_counted"),
                F.coalesce(ratio > 0, F.lit(False)).alias("_filled"),
            )
        )
    long = gaps.select("symbol", F.explode(F.array(*per_horizon)).alias("_h")).select("symbol", "_h.*")
    counted = long.filter(F.col("_counted"))
    out = counted.groupBy("symbol", "horizon_minutes").agg(
        F.count(F.lit(1)).alias("gaps"), F.count_if(F.col("_filled")).alias("filled")
    )
    rate = (F.col("filled") * F.lit(100) / F.col("gaps")).cast("double")
    return out.withColumn("fill_rate_pct", rate).withColumn("meets_target", F.col("fill_rate_pct") >= F.lit(threshold))
