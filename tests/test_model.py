"""The gap-fill classifier scores held-out later days and learns a clear rule."""

import datetime as dt
import random

from pyspark.sql import functions as F

from barsmith.operators.model import accuracy, gap_fill_classifier
from barsmith.sources.schemas import GOLD


def synthetic_gold(spark, n_days=200):
    """Made-up gap days where small gaps fill and large gaps do not."""
    rng = random.Random(3)
    rows = []
    start = dt.date(2025, 1, 1)
    for sym in ("AAA", "BBB", "CCC"):
        for d in range(n_days):
            gap = rng.uniform(-6, 6)
            prev = 10.0
            open_ = prev * (1 + gap / 100)
            filled = 1 if abs(gap) < 2 else 0
            rows.append((sym, start + dt.timedelta(days=d), open_, prev, open_ - prev, gap, 10.0,
                         int(open_ > 10.0), "UPWARD" if rng.random() < 0.5 else "DOWNWARD", filled, 1000.0, 10.0))
    return spark.createDataFrame(rows, GOLD)


def test_holdout_accuracy(spark):
    scored = gap_fill_classifier(synthetic_gold(spark), holdout=0.25)
    latest_train = dt.date(2025, 1, 1) + dt.timedelta(days=int(200 * 0.75) - 1)
    dates = scored.agg(F.min("trading_date").alias("lo")).collect()[0]
    assert dates["lo"] >= latest_train - dt.timedelta(days=2)
    assert scored.count() > 100
    acc = scored.agg(accuracy(scored).alias("a")).collect()[0]["a"]
    assert acc >= 0.9
    probs = scored.agg(F.min("fill_probability").alias("lo"), F.max("fill_probability").alias("hi")).collect()[0]
    assert 0.0 <= probs["lo"] <= probs["hi"] <= 1.0
