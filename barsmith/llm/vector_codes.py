"""Short codes for vectors: each quarter of a vector becomes the index of the nearest codebook entry.

The codebooks are fitted to all vectors by rounds of assignment and averaging, in whole
numbers, so the result does not depend on how the table is split. Vectors are put into metric
trees once (:mod:`barsmith.llm.ball_tree`). A round sends the codebooks to the trees and adds
up what their balls report; only sums per entry reach the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.ball_tree import assign, grow
from barsmith.llm.tables import read
from barsmith.sources.workspace import run_dir

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Vectors in one set of trees.
BLOCK = 4_096


def whole_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(key, label, vector) with components as whole numbers of 1/1024, without unusable vectors."""
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x * SCALE))
    return rows.filter(F.col("vector").isNotNull() & usable & (F.size("vector") > 0)).withColumn("vector", whole)


def plant_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of vectors: keys, labels, and the points and tree of each part."""
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(start, BLOCK)
            points = np.stack(batch.column("vector").to_numpy(zero_copy_only=False)).astype(float)
            trees = [(part.astype(np.int32), grow(part)) for part in np.split(points, PARTS, axis=1)]
            keys, labels = (pa.ListArray.from_arrays([0, batch.num_rows], batch.column(name)) for name in ("key", "label"))
            yield pa.RecordBatch.from_arrays([keys, labels, pa.array([pickle.dumps(trees)], pa.binary())], ["keys", "labels", "trees"])


def entry_sums(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Per part and entry, the sum of the points nearest to it, followed by their number."""
    shape = (*books.shape[:2], books.shape[2] + 1)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for trees in batch.column("trees").to_pylist():
                for (points, tree), book, own in zip(pickle.loads(trees), books, sums):
                    for ball, rows, nearest in assign(tree, points.astype(float), book):
                        own[:, -1] += np.bincount(nearest, minlength=len(own)) * (1 if ball is None else len(rows))
                        if ball is None:
                            np.add.at(own[:, :-1], nearest, points[rows])
                        else:
                            own[nearest[0], :-1] += ball.total.astype(np.int64)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(sums.ravel()[slots])], ["slot", "total"])

    out = np.zeros(shape, np.int64)
    for slot, total in blocks.select("trees").mapInArrow(report, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect():
        out.flat[slot] = total  # one row per codebook component at most
    return out


def coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """(key, label, code, error) of every vector."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch.column("trees").to_pylist()):
                codes, error = [], 0
                for (points, tree), book in zip(pickle.loads(trees), books):
                    points, nearest = points.astype(float), np.zeros(len(points), np.int64)
                    for _, rows, entry in assign(tree, points, book):
                        nearest[rows] = entry
                    codes.append(nearest)
                    error = error + ((points - book[nearest]) ** 2).sum(1).astype(np.int64)
                text = [bytes(c).hex() for c in np.column_stack(codes).astype(np.uint8)]
                keys, labels = (batch.column(name).slice(i, 1).flatten() for name in ("keys", "labels"))
                yield pa.RecordBatch.from_arrays([keys, labels, pa.array(text, pa.string()), pa.array(error)], ["key", "label", "code", "error"])

    kinds = {name: blocks.schema[f"{name}s"].dataType.elementType.simpleString() for name in ("key", "label")}
    return blocks.mapInArrow(code, f"key {kinds['key']}, label {kinds['label']}, code string, error long")


def encode_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, as (key, label, code, error), and the codebooks by part, entry and position.

    A code has two hex digits per part; the error is the squared distance to what the code
    stands for. The codebooks start as the parts of the 256 vectors with the smallest keys,
    or of all if there are fewer. Ties between entries go to the lower index, and unused entries stay.

    Vectors that are NULL or empty, or hold NULL, NaN or infinite components, are left out.
    The others must have one length, a multiple of four. Components are exact up to 4,000 in
    size. Repeated rows count as often as they occur, and a table without vectors gives no codes.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, key, vector, label)
    first = kept.orderBy(F.col("key").asc_nulls_last(), "vector").select("vector").limit(ENTRIES).collect()
    start = np.array([r[0] for r in first], float).reshape(len(first), PARTS, -1 if first else 0)
    books = start.transpose(1, 0, 2)

    folder = run_dir(spark, "vector-codes")
    kinds = {name: kept.schema[name].dataType.simpleString() for name in ("key", "label")}
    planted = kept.mapInArrow(plant_trees, f"keys array<{kinds['key']}>, labels array<{kinds['label']}>, trees binary")
    planted.write.parquet(f"{folder}/trees")
    blocks = spark.read.parquet(f"{folder}/trees")
    for _ in range(ROUNDS if first else 0):
        sums = entry_sums(blocks, books)
        number = sums[:, :, -1:]
        books = np.where(number > 0, sums[:, :, :-1] // np.maximum(number, 1), books).astype(float)
    coded(blocks, books).write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes").withColumnRenamed("key", key), books


def document_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the summed error of their label and a checksum of the codebooks."""
    codes, books = encode_vectors(read(spark, tables_dir, "embeddings"))
    checksum = sha256(",".join(map(str, books.astype(np.int64).ravel())).encode()).hexdigest()
    per_label = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
