"""Distribution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of the quantile sketch is 1 / ACCURACY.
ACCURACY = 10_000


def approx_quantiles(df: DataFrame, value: str, quantiles: dict[str, float], by: str = "symbol") -> DataFrame:
    """Per ``by``: exact count ``n`` of non-NULL ``value`` and approximate quantiles.

    Uses Spark's mergeable quantile sketch (``percentile_approx``), aggregated
    partially on each task before the shuffle, so no group is ever gathered
    whole. Each result is one of the input values, its rank within
    ``n / ACCURACY`` of the exact rank.
    """
    names = list(quantiles)
    probs = F.array(*[F.lit(quantiles[k]) for k in names])
    agg = (
        df.filter(F.col(value).isNotNull())
        .groupBy(by)
        .agg(F.count(value).alias("n"), F.percentile_approx(value, probs, ACCURACY).alias("_q"))
    )
    return agg.select(by, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
