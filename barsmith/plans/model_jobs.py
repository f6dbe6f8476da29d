"""Model jobs over the stored bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import daily, model
from barsmith.plans.context import stored_bars


def gap_fill_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a gap-fill model on earlier gap days and score the held-out latest 20% of days."""
    return model.gap_fill_classifier(daily.gold_gap_signals(stored_bars(spark, tables_dir)))
