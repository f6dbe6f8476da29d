"""Signal, screen and report jobs over the stored bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import daily, forecast, gaps, reports, settings, signals, trades
from barsmith.operators.bars import localize
from barsmith.operators.stats import approx_quantiles
from barsmith.plans.context import read_stored, stored_bars, stored_series
from barsmith.plans.daily_jobs import daily_features_per_bar
from barsmith.sources.sinks import publish
from barsmith.sources.workspace import run_dir


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.gold_gap_signals(stored_bars(spark, tables_dir))


def scan_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade signal for each symbol's latest gap day."""
    return signals.scan_signals(_gold(spark, tables_dir))


def signal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The LONG, SHORT or NONE decision for every gap day."""
    return signals.signal_history(_gold(spark, tables_dir))


def signal_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each signal direction saw its gap fill the same day, against the 70% goal."""
    hist = signals.signal_history(_gold(spark, tables_dir)).filter(F.col("signal").isin(signals.LONG, signals.SHORT))
    out = gaps.fill_rate(hist, F.col("gap_filled_flag") == 1, by=("signal",), count_name="signals")
    return out.select("symbol", "signal", "signals", "filled", "fill_rate_pct", "meets_target")


def fill_rate_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of overnight gaps that filled per symbol, trend and position against the 20-day average."""
    out = gaps.fill_rate(_gold(spark, tables_dir), F.col("gap_filled_flag") == 1, by=("daily_trend", "is_above_ma_20"))
    return out.select("symbol", "daily_trend", "is_above_ma_20", "days", "filled", "fill_rate_pct", "meets_target")


def gold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review copy of the daily gap table: rounded, no average column, newest day first."""
    return reports.format_gold_report(_gold(spark, tables_dir))


def readme_gap_up_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical screen: 2-5% gap up, open above the 20-day average, day volume above 1.2x its average."""
    summary = daily.daily_session_summary(stored_bars(spark, tables_dir))
    gold = daily.gap_features(daily.prior_day_features(summary))
    return signals.gap_up_signals(gold, summary)


def gap_pct_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each symbol's overnight gap percentage."""
    return approx_quantiles(_gold(spark, tables_dir), "gap_percentage", {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def bars_with_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with its unrounded bar gap and the prior day's 20-day averages."""
    feats = daily.prior_day_features(daily.daily_session_summary(stored_bars(spark, tables_dir)))
    return daily.attach_daily_features(localize(gaps.bar_gap(stored_series(spark, tables_dir))), feats)


def sma_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each bar's close sits from the prior day's 20-day average close."""
    out = signals.sma_deviation(daily_features_per_bar(spark, tables_dir))
    return out.select("symbol", "ts", "close", "sma_20_daily", "deviation_val", "deviation_pct")


def gap_up_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that opened 1-10% above the previous close and closed above the prior 20-day average."""
    return signals.gap_up_screen(bars_with_daily_features(spark, tables_dir))


def gap_up_screen_at_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-up screen at the 04:00 New York pre-market opening bar only."""
    return signals.gap_up_screen(bars_with_daily_features(spark, tables_dir), at="04:00:00")


def gap_up_screen_low_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-up screen keeping bars whose range is under 5% of the prior 20-day average close."""
    return signals.screen_refinements(gap_up_screen(spark, tables_dir), max_range=0.05)


def gap_up_screen_volume_confirmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-up screen keeping bars whose volume exceeds 1.2x the prior 20-day average day volume."""
    return signals.screen_refinements(gap_up_screen(spark, tables_dir), vol_mult=1.2)


def gap_up_screen_recent(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The gap-up screen limited to bars from the day before ``as_of`` onward.

    ``as_of`` defaults to the newest stored bar time, evaluated as a scalar
    subquery inside the same plan.
    """
    if as_of is None:
        as_of = read_stored(spark, tables_dir).select(F.max("DATETIME")).scalar()
    elif not isinstance(as_of, F.Column):
        as_of = F.lit(as_of).cast("timestamp")
    return signals.screen_refinements(gap_up_screen(spark, tables_dir), since=signals.recent_cutoff(as_of))


def bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printable gap-up screen: time to the minute, eight numeric columns rounded to 2 places."""
    return reports.format_bar_report(gap_up_screen(spark, tables_dir))


def fill_rate_by_gap_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of overnight gaps that filled per symbol and gap-size bucket (0-1%, 1-2%, 2-5%, 5%+)."""
    gold = _gold(spark, tables_dir).filter(F.col("gap_percentage").isNotNull())
    sized = gold.withColumn("gap_size", gaps.gap_size_bucket(F.col("gap_percentage")))
    out = gaps.fill_rate(sized, F.col("gap_filled_flag") == 1, by=("gap_size",))
    return out.select("symbol", "gap_size", "days", "filled", "fill_rate_pct", "meets_target")


def overnight_gap_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of same-direction overnight gaps per symbol, their fills and whether the next gap filled."""
    return gaps.gap_streaks(_gold(spark, tables_dir)).select(
        "symbol", "direction", "start_date", "end_date", "days", "filled", "next_gap_filled"
    )


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.gap_trades(stored_bars(spark, tables_dir), _gold(spark, tables_dir))


def gap_trade_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trade per LONG or SHORT signal, closed at full reversion or at the end of the session."""
    return _trades(spark, tables_dir).select(*trades.TRADE_COLUMNS)


def strategy_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate and returns of the gap trades per signal, trend and position against the 20-day average."""
    return trades.performance_by_condition(_trades(spark, tables_dir))


def high_probability_signals(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Signals whose symbol and direction had reached the 70% fill goal by then, published as a table."""
    proven = signals.proven_signals(signals.signal_history(_gold(spark, tables_dir)))
    return publish(proven, out_root or run_dir(spark, "signals"), "high_probability_signals")


def _settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settings.trades_by_setting(stored_bars(spark, tables_dir), _gold(spark, tables_dir))


def exit_rule_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What trades would have returned under each gap threshold and exit rule."""
    return settings.exit_rule_sweep(_settled(spark, tables_dir))


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade each date with the threshold and exit rule that did best before it, and follow the capital."""
    return settings.walk_forward(_settled(spark, tables_dir))


def opening_reversion_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before each open, how likely price returns to the previous close within 30 minutes."""
    return forecast.reversion_forecast(forecast.opening_days(stored_bars(spark, tables_dir), _gold(spark, tables_dir)))
