"""Gap-study jobs: bar gaps, outcome views, fill rates and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import gaps
from barsmith.operators.bars import at_time_of_day
from barsmith.operators.fill_time import gap_fill_time
from barsmith.operators.stats import approx_quantiles
from barsmith.plans.context import stored_bars, stored_series


def bar_to_bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent gap between each bar's open and the previous bar's close, positive meaning up."""
    return gaps.bar_gap(stored_series(spark, tables_dir)).select("symbol", "ts", "open", "prev_close", "gap_pct")


def bar_gap_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar: the sign-inverted gap from the previous close and a 20-bar volume-weighted price, rounded."""
    return gaps.bar_gap_view(stored_series(spark, tables_dir), 20)


def bar_gap_view_1560(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar-gap view with its fallback average over 1,560 bars."""
    return gaps.bar_gap_view(stored_series(spark, tables_dir), 1560)


def premarket_open_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar-gap rows of the 04:00 New York pre-market opening bar of each day."""
    return at_time_of_day(gaps.bar_gap_view(stored_series(spark, tables_dir), 20), "04:00:00")


def gap_outcome_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each bar gap above 0.5%, how much of it closed one hour later."""
    return gaps.gap_outcome_view(stored_series(spark, tables_dir))


def gap_outcomes_30min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap outcomes 30 minutes after each significant bar gap."""
    return gaps.gap_outcome_view(stored_series(spark, tables_dir), horizon_minutes=30)


def premarket_gap_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes one hour later for the gaps at the 04:00 pre-market opening bar only."""
    return gaps.gap_outcome_view(stored_series(spark, tables_dir), at="04:00:00")


def fill_rate_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the share of significant bar gaps that filled fully or partly within the hour."""
    outcomes = gaps.gap_outcomes(stored_series(spark, tables_dir))
    filled = F.col("result").isin(gaps.FULL_FILL, gaps.PARTIAL_FILL)
    return gaps.fill_rate(outcomes, filled, count_name="gaps").select(
        "symbol", "gaps", "filled", "fill_rate_pct", "meets_target"
    )


def gap_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and outcome class, the number of gaps and their rounded share."""
    outcomes = gaps.gap_outcomes(stored_series(spark, tables_dir))
    return gaps.class_counts(outcomes).select("symbol", "result", "gaps", "share_pct")


def fill_pct_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the filled percentage of significant bar gaps, per symbol."""
    outcomes = gaps.gap_outcomes(stored_series(spark, tables_dir))
    return approx_quantiles(outcomes, "pct_of_gap_filled", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def gap_fill_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and New York hour of day, the share of significant bar gaps that filled within the hour."""
    outcomes = gaps.gap_outcomes(stored_series(spark, tables_dir)).withColumn("hour", F.hour("gap_time"))
    filled = F.col("result").isin(gaps.FULL_FILL, gaps.PARTIAL_FILL)
    return gaps.fill_rate(outcomes, filled, by=("hour",), count_name="gaps").select(
        "symbol", "hour", "gaps", "filled", "fill_rate_pct", "meets_target"
    )


def fill_rate_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the share of significant bar gaps filled 15, 30, 60 and 120 minutes later."""
    return gaps.fill_rate_by_horizon(stored_series(spark, tables_dir)).select(
        "symbol", "horizon_minutes", "gaps", "filled", "fill_rate_pct", "meets_target"
    )


def intraday_gap_fill_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from each significant bar gap until price first returns to the previous close."""
    return gap_fill_time(stored_bars(spark, tables_dir))
