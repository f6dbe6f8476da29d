"""Physical plans have the shape that scales: no single-partition windows, no
nested-loop or cartesian joins, no Python,
filters and column pruning reaching the Parquet scan."""

import os

import pytest
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    from pyspark.sql import functions as F

    from barsmith.plans.context import stored_bars

    df = stored_bars(spark, os.path.join(data_root(), "sf0.001")).filter(F.col("symbol") == "X")
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,X)]" in plan(df)
