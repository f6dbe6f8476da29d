"""Predict whether a day's overnight gap fills, from features known at the open.

Training and scoring run on Spark ML (distributed logistic regression). Days
are split by time: the latest ``holdout`` share of trading dates is held out
and scored, so the model is judged on days it never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import pct

FEATURES = (
    "gap_percentage",
    "abs_gap_percentage",
    "gap_up",
    "is_above_ma_20",
    "trend_up",
    "open_vs_sma_pct",
    "close_vs_vwap_pct",
)


def model_features(gold: DataFrame) -> DataFrame:
    """Numeric features of each gap day, all known before the regular session opens."""
    def z(c: Column) -> Column:
        return F.coalesce(c.cast("double"), F.lit(0.0))

    return gold.select(
        "symbol",
        "trading_date",
        F.col("gap_filled_flag").cast("double").alias("label"),
        z(F.col("gap_percentage")).alias("gap_percentage"),
        z(F.abs(F.col("gap_percentage"))).alias("abs_gap_percentage"),
        z(F.col("gap_value") > 0).alias("gap_up"),
        z(F.col("is_above_ma_20")).alias("is_above_ma_20"),
        z(F.col("daily_trend") == "UPWARD").alias("trend_up"),
        z(pct(F.col("pre_market_open") - F.col("sma_20_daily"), F.col("sma_20_daily"))).alias("open_vs_sma_pct"),
        z(pct(F.col("prev_regular_close") - F.col("prev_daily_vwap_20"), F.col("prev_daily_vwap_20"))).alias(
            "close_vs_vwap_pct"
        ),
    )


def holdout_cutoff(df: DataFrame, holdout: float) -> Column:
    """The trading date below which days are used for training (scalar subquery)."""
    q = df.select(F.percentile_approx(F.unix_date("trading_date"), 1.0 - holdout, 10_000)).scalar()
    return F.date_from_unix_date(q)


def gap_fill_classifier(gold: DataFrame, holdout: float = 0.2, reg: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Train on the earlier days, score the held-out later days.

    Output per held-out day: the actual ``gap_filled_flag``, the predicted
    class and the predicted probability that the gap fills.
    """
    feats = model_features(gold)
    cutoff = holdout_cutoff(feats, holdout)
    train = feats.filter(F.col("trading_date") <= cutoff)
    test = feats.filter(F.col("trading_date") > cutoff)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter, standardization=True
            ),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "symbol",
        "trading_date",
        F.col("label").cast("int").alias("gap_filled_flag"),
        F.col("prediction").cast("int").alias("predicted_fill"),
        vector_to_array("probability")[1].alias("fill_probability"),
    )


def accuracy(scored: DataFrame) -> Column:
    """Share of held-out days whose class was predicted correctly."""
    return F.avg((F.col("gap_filled_flag") == F.col("predicted_fill")).cast("double"))
