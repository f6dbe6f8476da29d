"""The stored bar table: Parquet partitioned by run and by the bar's UTC date.

Every change is a run with a folder of its own, ``run=<name>``, and counts once its commit
record exists. The record lists all pieces that make up the table from then on, so readers
open one small file instead of listing the folders of every run, and see complete runs only.
A stop at any moment leaves the table as it was, and running the same change again replaces
the folder it left behind. A run adds rows, replaces whole days, or compacts days that many
runs have left in pieces. Folders that no longer count are left for slow readers.

Each record also names a small table of marks, the latest bar time per symbol, so an ingest
run need not scan the store for them.

Daily partitions let time filters prune whole days. A store may also read earlier tables
(``snapshots``) that it never writes, e.g. a legacy table it continues. One job at a time
may change a store; any number may read it.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.time import utc_date
from barsmith.sources.schemas import MARKS, STORED
from barsmith.sources.sinks import list_names, read_or_empty, read_small, write_small
from barsmith.sources.workspace import stored

PARTITION = "bar_date"
STORED_NAMES = [f.name for f in STORED.fields]
#: Pieces of one day from which on an append also compacts the day.
MOST_PIECES = 32


def with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, utc_date(F.col("DATETIME")))


def for_writing(df: DataFrame, by_time: bool = False) -> DataFrame:
    """Rows grouped by bar date before a partitioned write.

    The rebalance hint shuffles by date and lets adaptive execution size the
    output: small dates are merged into one file, and a heavy date is split
    over several tasks, so neither tiny files nor one oversized task result.
    With ``by_time`` each task already holds a span of time, and the rows stay there.
    """
    rows = with_partition(conform_stored(df))
    return rows if by_time else rows.hint("rebalance", PARTITION)


def high_water_marks(bars: DataFrame) -> DataFrame:
    """``hwm`` per symbol: its latest stored bar time. No rows means every symbol is a first load."""
    return bars.groupBy("symbol").agg(F.max("DATETIME").alias("hwm"))


def conform_stored(df: DataFrame) -> DataFrame:
    """Any frame with stored bar columns, in the full stored layout."""
    cols = [F.col(c) if c in df.columns else F.lit(None).cast(STORED[c].dataType).alias(c) for c in STORED_NAMES]
    return df.select(*cols)


@dataclass(frozen=True)
class BarStore:
    """A stored bar table at ``path`` plus read-only ``snapshots`` it continues."""

    path: str
    snapshots: tuple[str, ...] = field(default_factory=tuple)

    def commits(self, spark: SparkSession) -> list[str]:
        """Names of all commit records, in order: their number, kind and run."""
        return list_names(spark, f"{self.path}/_commits")

    def committed(self, spark: SparkSession, run: str) -> bool:
        return any(name.split(".", 2)[2] == run for name in self.commits(spark))

    def exists(self, spark: SparkSession) -> bool:
        return bool(self.commits(spark))

    def state(self, spark: SparkSession) -> dict:
        """The table as of the last commit: the runs that hold each day, and the run that wrote the marks."""
        done = self.commits(spark)
        return json.loads(read_small(spark, f"{self.path}/_commits/{done[-1]}")) if done else {"days": {}, "marks": None}

    def read_pieces(self, spark: SparkSession, days: dict[str, list[str]]) -> DataFrame:
        """The rows of the given days and runs, with the ``bar_date`` partition column."""
        folders = [f"{self.path}/run={run}/{day}" for day, runs in days.items() for run in runs]
        if not folders:
            return with_partition(spark.createDataFrame([], STORED))
        table = spark.read.schema(STORED).option("basePath", self.path).parquet(*folders)
        return table.select(*STORED_NAMES, PARTITION)

    def read_own(self, spark: SparkSession, since: dt.date | None = None) -> DataFrame:
        """This store's own rows with their ``bar_date``; from the day ``since`` on, if given."""
        days = self.state(spark)["days"]
        return self.read_pieces(spark, {d: runs for d, runs in days.items() if since is None or d >= f"{PARTITION}={since}"})

    def run_days(self, spark: SparkSession, run: str) -> list[str]:
        return [name for name in list_names(spark, f"{self.path}/run={run}") if name.startswith(f"{PARTITION}=")]

    def read_run(self, spark: SparkSession, run: str) -> DataFrame:
        """The rows that one run wrote."""
        return self.read_pieces(spark, {day: [run] for day in self.run_days(spark, run)}).select(*STORED_NAMES)

    def read_snapshots(self, spark: SparkSession) -> DataFrame:
        """The rows of the earlier tables."""
        out = spark.createDataFrame([], STORED)
        for path in self.snapshots:
            out = out.unionByName(read_or_empty(spark, path, STORED).select(*STORED_NAMES))
        return out

    def read(self, spark: SparkSession, since: dt.date | None = None) -> DataFrame:
        """All stored rows (snapshots and own) in the stored layout; from the UTC day ``since`` on, if given."""
        old = self.read_snapshots(spark)
        if since is not None:
            start = dt.datetime.combine(since, dt.time(), dt.timezone.utc)
            old = old.filter(F.col("DATETIME") >= F.lit(start))
        return old.unionByName(self.read_own(spark, since).select(*STORED_NAMES))

    def marks(self, spark: SparkSession) -> DataFrame:
        """``hwm`` per symbol, its latest stored bar time; all rows are read only if no run has kept it."""
        kept = self.state(spark)["marks"]
        if kept is None:
            # Stored first, the marks are known to be few, and no bar is shuffled to meet them.
            return stored(high_water_marks(self.read(spark)), "marks")
        return spark.read.schema(MARKS).parquet(f"{self.path}/_marks/{kept}")

    def write(self, rows: DataFrame, kind: str, run: str | None, by_time: bool = False) -> str:
        spark = rows.sparkSession
        done = self.commits(spark)
        run = run or f"{kind}-{len(done):08d}"
        if self.committed(spark, run):
            return run
        for_writing(rows, by_time).write.mode("overwrite").partitionBy(PARTITION).parquet(f"{self.path}/run={run}")
        state, written = self.state(spark), self.run_days(spark, run)
        state["days"] |= {day: [run] if kind != "append" else [*state["days"].get(day, []), run] for day in written}
        if kind == "append" and (written or state["marks"] is None):
            latest = self.marks(spark).unionByName(high_water_marks(self.read_run(spark, run)))
            latest.groupBy("symbol").agg(F.max("hwm").alias("hwm")).write.mode("overwrite").parquet(f"{self.path}/_marks/{run}")
            state["marks"] = run
        elif kind == "replace":
            state["marks"] = None  # a replaced day may have lost a symbol's latest bar
        write_small(spark, f"{self.path}/_commits/{len(done):08d}.{kind}.{run}", json.dumps(state))
        return run

    def append(self, rows: DataFrame, run: str | None = None, by_time: bool = False) -> str:
        """Add rows, creating the table if absent; returns the run's name.

        With a name, the same run is added once however often it is repeated. Without
        one, a run takes the next free name, and so the folder of one that was stopped.
        ``by_time`` says that each task holds a span of time, which saves a shuffle.
        """
        run = self.write(rows, "append", run, by_time)
        self.compact(rows.sparkSession, MOST_PIECES)
        return run

    def replace_days(self, rows: DataFrame, run: str | None = None) -> str:
        """Replace exactly the bar dates present in ``rows``, which may come from this store.

        ``rows`` must hold the complete new content of each of its dates.
        """
        return self.write(rows, "replace", run)

    def compact(self, spark: SparkSession, most_pieces: int = 1) -> None:
        """Write each day that lies in more than ``most_pieces`` pieces anew as one, without changing a row.

        Without such a day nothing happens. Repeated rows stay repeated.
        """
        days = {day: runs for day, runs in self.state(spark)["days"].items() if len(runs) > most_pieces}
        if days:
            self.write(self.read_pieces(spark, days), "compact", None)
