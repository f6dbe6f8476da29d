"""Reading the text tables and moving text through Arrow in bounded slices."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 8_000_000
#: A word of digits, a-z and non-ASCII characters, as bytes of lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, on any file system Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` bytes of ``column``, one row at least.

    Working memory then follows the slice, not the number of rows Spark puts in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; NULL reads as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def per_row(flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of ``flat`` over consecutive runs of the given lengths; 0 for an empty run."""
    total = np.concatenate([[0], np.cumsum(flat, dtype=np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
