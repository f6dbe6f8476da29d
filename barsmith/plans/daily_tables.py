"""The indicator, gap and signal tables of the daily run, kept current from newly stored bars.

Ingest only ever adds bars after a symbol's latest one, so what the tables say about earlier
bars stays. A run reads the bars that the store gained since the tables were last updated,
and the last few indicator rows of each symbol, which its rolling averages continue. Only if
stored days were replaced are the tables built anew.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.time import utc_date
from barsmith.operators.bars import canonical_bars
from barsmith.operators.indicators import silver_indicators
from barsmith.operators.series import numbered_bars
from barsmith.operators.signals import latest_per_symbol
from barsmith.sources.schemas import SILVER
from barsmith.sources.sinks import list_names, read_small, write_small
from barsmith.sources.store import BarStore
from barsmith.streaming.gap_tables import GapTables

#: Bars that an indicator's frame reaches back over.
FRAME = 20
#: Pieces of the indicator table from which on they are written as one.
MOST_PIECES = 32


def next_indicators(tail: DataFrame, bars: DataFrame) -> DataFrame:
    """Indicator rows of ``bars``, which follow the ``tail``: each symbol's last ``FRAME - 1`` indicator rows."""
    day = utc_date(F.col("ts"))
    # What the running volume of the tail's last day holds beyond the rows of the tail.
    per_day = tail.groupBy("symbol", day.alias("day")).agg(
        F.max("ts").alias("last"), (F.max_by("daily_cumulative_vol", "ts") - F.coalesce(F.sum("volume"), F.lit(0))).alias("before")
    )
    latest = per_day.groupBy("symbol").agg(F.max(F.struct("last", "day", "before")).alias("t"))
    rows = silver_indicators(tail.select(*bars.columns).unionByName(bars)).join(latest, "symbol", "left")
    continued = (day == F.col("t.day")) & F.col("t.before").isNotNull()
    volume = F.when(continued, F.coalesce("daily_cumulative_vol", F.lit(0)) + F.col("t.before")).otherwise(F.col("daily_cumulative_vol"))
    new = rows.filter(F.col("t").isNull() | (F.col("ts") > F.col("t.last")))
    return new.withColumn("daily_cumulative_vol", volume).select(*SILVER.fieldNames())


@dataclass(frozen=True)
class DailyTables:
    """The tables under ``root`` that follow one store."""

    root: str

    @property
    def gaps(self) -> GapTables:
        return GapTables(f"{self.root}/gaps")

    def state(self, spark: SparkSession) -> dict:
        """How many commits of the store the tables know, and the pieces of the indicator table."""
        done = list_names(spark, f"{self.root}/_states")
        return json.loads(read_small(spark, f"{self.root}/_states/{done[-1]}")) if done else {"commits": 0, "pieces": []}

    def indicators(self, spark: SparkSession) -> DataFrame:
        pieces = [f"{self.root}/silver_indicators/{piece}" for piece in self.state(spark)["pieces"]]
        return spark.read.schema(SILVER).parquet(*pieces)

    def update(self, spark: SparkSession, store: BarStore) -> None:
        """Bring all tables up to the store. A stopped update is made up for by the next one."""
        state, commits = self.state(spark), store.commits(spark)
        news = [name.split(".", 2)[1:] for name in commits[state["commits"]:]]
        piece = f"{len(commits):08d}"
        if not state["pieces"] or any(kind == "replace" for kind, _ in news):
            rows, pieces, tail = silver_indicators(numbered_bars(store.read(spark))), [], None
        else:
            added = [store.read_run(spark, run) for kind, run in news if kind == "append"]
            if not added:
                return
            stored = reduce(DataFrame.unionByName, added)
            self.gaps.refresh(spark, store, stored, piece)
            tail = spark.read.schema(SILVER).parquet(f"{self.root}/_tails/{state['pieces'][-1]}")
            rows, pieces = next_indicators(tail, canonical_bars(stored)), state["pieces"]
            if len(pieces) >= MOST_PIECES:
                rows, pieces = self.indicators(spark).unionByName(rows), []
        folder = f"{self.root}/silver_indicators/{piece}"
        rows.select(*SILVER.fieldNames()).write.mode("overwrite").parquet(folder)
        written = spark.read.schema(SILVER).parquet(folder)
        if tail is None:
            self.gaps.build(spark, written)  # the indicator table has each bar once, in its best version
        ends = latest_per_symbol(written if tail is None else written.unionByName(tail).distinct(), "ts", FRAME - 1)
        ends.write.mode("overwrite").parquet(f"{self.root}/_tails/{piece}")
        write_small(spark, f"{self.root}/_states/{piece}", json.dumps({"commits": len(commits), "pieces": [*pieces, piece]}))
