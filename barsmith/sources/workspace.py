"""Where jobs publish tables and cut lineage.

Published tables live in a shared folder. A cluster names it in
``spark.checkpoint.dir``; the folder is read from the session and never
invented on a cluster. Only a local session without that setting (tests,
a laptop) gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    If it is unset and the master is local, a new scratch folder is created and
    registered as the checkpoint folder. On a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    scratch = tempfile.mkdtemp(prefix="barsmith-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one job run inside the shared folder."""
    return f"{shared_dir(spark)}/barsmith/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """The same rows, written to a fresh folder of the shared one and read back.

    Plans on top start from the size of the files. After a checkpoint they would start from
    Spark's estimate, which multiplies the sizes of both sides at every join. A small table
    then isn't known to be small, and in a loop the number itself fills the driver's memory.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
