"""Pack tokenized documents into training sequences of bounded length with little room left.

The token ids are written once, in pieces that fit a sequence. Only a count of pieces per
length reaches the driver, which plans the sequences from it (:mod:`barsmith.llm.packing_plan`).
Each piece then finds its own place: it is the n-th of its length, and the plan says where
the n-th piece of that length goes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm.packing_plan import Run, plan
from barsmith.llm.tables import read, slices
from barsmith.llm.token_counts import FAST_PRE_TOKENS, ODD_NUMBERS, PRE_TOKENS, byte_symbols
from barsmith.sources.workspace import run_dir

SEQUENCE_TOKENS = 2048
#: The id that ends every document.
END_ID = 0
#: Pre-tokens whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Characters from which on a text is split while it is encoded, not before.
LONG_TEXT = 1_000_000


class PieceIds(dict):
    """Pre-tokens with their ids, as little-endian 32-bit integers; the tokenizer's model is asked once for each."""

    def __init__(self, tokenizer: Tokenizer, special: list[str]):
        self.model = tokenizer.model
        #: The model reads each byte as the character that stands for it, here by its Latin-1 code.
        self.stands_for = dict(enumerate(byte_symbols()))
        self.special = {word: pack("<I", tokenizer.token_to_id(word)) for word in special}
        self.update(self.special)

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
            self.update(self.special)
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.stands_for))
        self[word] = found = pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return found


class Encoder:
    """Token ids of whole texts by a byte-level BPE tokenizer, which splits texts into pre-tokens first."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        if parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("not a plain byte-level BPE tokenizer")
        special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.known = PieceIds(Tokenizer.from_str(spec), special)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def pre_tokens(self, text: str) -> Iterable[str]:
        split = FAST_PRE_TOKENS if text.isascii() or not ODD_NUMBERS.search(text) else PRE_TOKENS
        return split.findall(text) if len(text) < LONG_TEXT else (m.group() for m in split.finditer(text))

    def __call__(self, text: str) -> bytes:
        parts = self.special.split(text) if self.special else [text]
        words = chain.from_iterable([part] if i % 2 else self.pre_tokens(part) for i, part in enumerate(parts))
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The encoder of this worker, which keeps what it knows from task to task."""
    return Encoder(spec)


def cut(tokens: int, size: int) -> list[int]:
    """Where the pieces of a document start and end: all hold ``size`` tokens, but the first may hold fewer."""
    return [0, *range(tokens % size or size, tokens + 1, size)]


def tokenized_pieces(docs: DataFrame, spec: str, size: int, end_id: int, key: str, text: str) -> DataFrame:
    """(key, piece, start, length, ids, task, nth): ``nth`` counts the earlier pieces of that length in the task."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    spec_of = docs.sparkSession.sparkContext.broadcast(spec)
    end = np.array([end_id], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(spec_of.value), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in slices(batches):
            owner, piece, start, length, ids, nth = [], [], [], [], [], []
            for row, value in enumerate(batch.column("text").to_pylist()):
                tokens = encode(value or "") + end
                cuts = cut(len(tokens) // 4, size)
                for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(row)
                    piece.append(i)
                    start.append(lo)
                    length.append(hi - lo)
                    ids.append(tokens[4 * lo:4 * hi])
                    nth.append(seen[hi - lo])
                    seen[hi - lo] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int32()), pa.array(ids, pa.binary()), pa.array([task] * len(owner), pa.int32()), pa.array(nth, pa.int64())],
                ["key", "piece", "start", "length", "ids", "task", "nth"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(tokenize, f"key {kind}, piece int, start long, length int, ids binary, task int, nth long")


class Places:
    """Where the n-th piece of each length goes, from the runs of a plan."""

    def __init__(self, runs: list[Run]):
        found, used, sequence = [], {}, 0
        for run in runs:
            offset = 0
            for length in run.lengths:
                first = used.get(length, 0)
                found.append((length, first, sequence, offset))
                used[length] = first + run.repeats
                offset += length
            sequence += run.repeats
        table = np.array(sorted(found), np.int64).reshape(-1, 4)
        self.slot, self.first, self.sequence, self.offset = self.slots(table[:, 0], table[:, 1]), *table.T[1:]

    @staticmethod
    def slots(length: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """One number for both, which keeps their order."""
        return length.astype(np.int64) << 46 | nth

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence of each piece, and its offset there."""
        at = np.searchsorted(self.slot, self.slots(length, nth), side="right") - 1
        return self.sequence[at] + nth - self.first[at], self.offset[at]


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of all documents, placed in sequences of at most ``size`` tokens.

    Columns: the key, piece, start (tokens of the document before the piece), length, ids
    (little-endian unsigned 32-bit integers), sequence_id and offset. Every document ends
    with ``end_id``, so a NULL or empty text is one piece of one token. Only documents longer
    than a sequence are cut, however long they are. Special strings inside texts are encoded
    as the tokenizer does by default. Repeated rows are packed as often as they occur. An
    empty table gives no pieces. Other columns are dropped, whatever their names.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    folder = run_dir(spark, "packing")
    # Written first: which piece is the n-th of its length must not change when a task runs again.
    tokenized_pieces(docs, spec, size, end_id, key, text).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/counts")
    per_task = spark.read.parquet(f"{folder}/counts")

    counts = np.zeros(size + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():  # at most ``size`` rows
        counts[length] = n
    places = spark.sparkContext.broadcast(Places(plan(counts, size)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.arrow_udf("struct<sequence_id: long, offset: int>")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        sequence, offset = places.value.find(length.to_numpy(zero_copy_only=False), nth.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(sequence, pa.int64()), pa.array(offset, pa.int32())], ["sequence_id", "offset"])

    placed = pieces.join(before, ["length", "task"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def document_packing(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of all documents lies, with a checksum of its ids.

    The tokenizer defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, tables_dir, "documents"), path).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "sequence_id", F.col("offset").cast("long").alias("offset"),
    )
