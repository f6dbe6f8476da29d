"""Sampled segmentation of text into the pieces of a SentencePiece model, and back.

All ways to cut a word into pieces form a lattice. A forward pass sums up the weight of
all paths to each position; a backward pass then draws one path, piece by piece, in
proportion to its weight. The draws depend only on the row's key, the seed and the place in the
text, so a rerun or a retried task gives the same pieces.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.lookup import Numbered, PairTable
from barsmith.llm.tables import per_row, read, slices

#: The character that stands for a blank inside a model's pieces.
BLANK = "▁"
#: Blanks and the letters or the signs after them, or a line end. SentencePiece cuts words
#: where the script changes, so no piece crosses into the next such part. A very long word
#: or gap is cut too, which keeps each lattice small. Any cut is lossless.
PARTS = re.compile(r" {0,16}[^\W\d_]{1,48}|\n| {0,16}(?:[^\w \n]|[\d_]){1,48}| {1,16}")
#: Pieces in the lattices that a worker remembers before it starts afresh.
REMEMBERED = 8_000_000
#: Above any character's code.
WIDE = 1 << 21
#: Factors of a published 64-bit mixing function.
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def uniform(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Random numbers in [0, 1) that depend on their seed and counter alone."""
    x = seeds + (counters.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * MIX[0]
    x = (x ^ x >> np.uint64(27)) * MIX[1]
    return ((x ^ x >> np.uint64(31)) >> np.uint64(11)).astype(np.float64) * 2.0**-53


@dataclass
class Pieces:
    """A model's pieces and their weights, with blanks written as blanks, and each id's text.

    A byte-pair model ranks its pieces instead of giving probabilities. The piece of rank r
    then weighs in proportion to 1 / (r + 1), as word frequencies fall with rank. Weights
    are raised to the power ``sharpness``: the higher, the closer to the single best path.
    """

    texts: list[bytes]
    of_byte: np.ndarray
    children: PairTable
    piece: np.ndarray
    log_weight: np.ndarray

    @classmethod
    def load(cls, path: str, sharpness: float) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        plain = [i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in plain]
        if all(s == int(s) for s in scores):
            scores = [-math.log(min(-s, count) + 1) for s in scores]
            whole = math.log(sum(map(math.exp, scores)))
            scores = [s - whole for s in scores]
        texts, of_byte = [b""] * count, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for b, i in enumerate(of_byte):
            texts[i] = bytes([b])
        # All pieces as a tree of characters: the child of node n by character c has the key n * WIDE + c.
        keys: dict[int, int] = {}
        ends: dict[int, tuple[int, float]] = {}
        for i, score in zip(plain, scores):
            word, node = model.id_to_piece(i).replace(BLANK, " "), 0
            for c in word:
                node = keys.setdefault(node * WIDE + ord(c), len(keys) + 1)
            ends[node] = i, score * sharpness
            texts[i] = word.encode()
        piece, log_weight = np.full(len(keys) + 1, -1, np.int32), np.zeros(len(keys) + 1)
        for node, (i, score) in ends.items():
            piece[node], log_weight[node] = i, score
        return cls(texts, np.array(of_byte, np.int32), PairTable(np.array(list(keys), np.int64)), piece, log_weight)

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell, without the blank put before it."""
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode()


@dataclass
class Lattices:
    """The forward sums of many parts, laid out so that many paths can be drawn at once.

    Every position of every part is a state, numbered from 1; state 0 is where parts begin.
    The pieces that can end in a state lie side by side from ``first`` on, the longest
    first, each with its running share of the state's weight.
    """

    last: np.ndarray
    first: np.ndarray
    share: np.ndarray
    back: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, parts: list[str], pieces: Pieces) -> Lattices:
        """Forward pass. A character that ends no piece becomes a piece of its own, -1 - its code."""
        sizes = np.array([len(p) for p in parts])
        text = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).astype(np.int64)
        part = np.repeat(np.arange(len(parts)), sizes)
        offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start, node, reach, found = np.arange(len(text)), np.zeros(len(text), np.int64), 0, []
        while len(start):
            child = pieces.children.find(node * WIDE + text[start + reach])
            on = child < len(pieces.piece) - 1
            start, node = start[on], child[on].astype(np.int64) + 1
            whole = pieces.piece[node] >= 0
            found.append((start[whole], start[whole] + reach, pieces.piece[node[whole]], pieces.log_weight[node[whole]]))
            reach += 1
            on = offset[start] + reach < sizes[part[start]]
            start, node = start[on], node[on]
        count = np.zeros(len(text), np.int32)
        for _, end, _, _ in found:
            count[end] += 1
        bare = np.flatnonzero(count == 0)
        count[bare] = 1
        found.append((bare, bare, -1 - text[bare], np.zeros(len(bare))))
        # States are numbered by their distance from the start of their part, so that one
        # step sums up the states at the same distance of all parts.
        order = np.argsort(offset.astype(np.uint8), kind="stable")
        state = np.empty(len(text), np.int32)
        state[order] = np.arange(1, len(text) + 1)
        first = np.concatenate([[0], np.cumsum(count[order])])
        free = first[state - 1]
        back, piece, log = np.empty(first[-1], np.int32), np.empty(first[-1], np.int32), np.empty(first[-1])
        for start, end, ids, weight in reversed(found):
            at = free[end]
            free[end] += 1
            back[at] = np.where(offset[start] > 0, state[start - 1], 0)
            piece[at], log[at] = ids, weight
        total, share = np.zeros(len(text) + 1), np.empty(len(log), np.float32)
        layers = np.concatenate([[0], np.cumsum(np.bincount(offset))])
        for s0, s1 in zip(layers, layers[1:]):
            lo, hi = first[s0], first[s1]
            heads, width = first[s0:s1] - lo, count[order[s0:s1]]
            paths = log[lo:hi] + total[back[lo:hi]]
            most = np.maximum.reduceat(paths, heads)
            paths = np.exp(paths - np.repeat(most, width))
            whole = np.add.reduceat(paths, heads)
            total[s0 + 1 : s1 + 1] = most + np.log(whole)
            run = np.cumsum(paths / np.repeat(whole, width))
            share[lo:hi] = run - np.repeat(np.arange(len(heads)), width)
        share[first[1:] - 1] = 1.0
        return cls(state[np.cumsum(sizes) - 1], np.append(0, first[:-1]), share, back, piece)

    def joined(self, more: Lattices) -> Lattices:
        """These parts and then ``more``."""
        shift = len(self.first) - 1
        return Lattices(
            np.concatenate([self.last, more.last + shift]), np.concatenate([self.first, more.first[1:] + len(self.share)]),
            np.concatenate([self.share, more.share]), np.concatenate([self.back, np.where(more.back > 0, more.back + np.int32(shift), 0)]),
            np.concatenate([self.piece, more.piece]),
        )

    def draw(self, which: np.ndarray, seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward pass for many occurrences of parts: pieces in text order, and how many each has."""
        state, who = self.last[which], np.arange(len(which))
        steps, counts = [], np.zeros(len(which), np.int64)
        while len(who):
            draw, edge = uniform(seeds[who], places[who] * 64 + len(steps)), self.first[state]
            beyond = np.flatnonzero(self.share[edge] <= draw)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[self.share[edge[beyond]] <= draw[beyond]]
            steps.append((who, self.piece[edge]))
            counts[who] += 1
            state = self.back[edge]
            on = state > 0
            who, state = who[on], state[on]
        out, ends = np.zeros(counts.sum(), np.int64), np.cumsum(counts)
        for back_by, (who, drawn) in enumerate(steps, 1):
            out[ends[who] - back_by] = drawn
        return out, counts


def spell(drawn: np.ndarray, counts: np.ndarray, of_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters that no piece has, in the pieces of their bytes."""
    odd = drawn < 0
    if not odd.any():
        return drawn, counts
    spelled = [chr(-1 - c).encode() for c in drawn[odd].tolist()]
    times = np.ones(len(drawn), np.int64)
    times[odd] = [len(s) for s in spelled]
    out = np.repeat(drawn, times)
    out[out < 0] = of_byte[np.frombuffer(b"".join(spelled), np.uint8)]
    return out, per_row(times, counts)


class Sampler:
    """Draws pieces for whole texts; remembers the lattices of parts already seen."""

    def __init__(self, pieces: Pieces, seed: int):
        self.pieces, self.seed = pieces, seed
        self.numbers, self.lattices = Numbered(), None

    def __call__(self, texts: list[str], keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Sampled pieces of all texts in one array, and how many each text has."""
        if self.lattices and len(self.lattices.share) > REMEMBERED:
            self.numbers, self.lattices = Numbered(), None
        known, which, sizes = len(self.numbers), [], []
        for text in texts:
            before = len(which)
            which += map(self.numbers.__getitem__, PARTS.findall(" " + text))
            sizes.append(len(which) - before)
        if new := list(islice(self.numbers, known, None)):
            more = Lattices.of(new, self.pieces)
            self.lattices = self.lattices.joined(more) if self.lattices else more
        sizes = np.array(sizes)
        seeds = np.array([xxhash.xxh64_intdigest(k, self.seed) for k in keys], np.uint64)
        places = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        drawn, counts = self.lattices.draw(np.array(which), np.repeat(seeds, sizes), places)
        drawn, counts = spell(drawn, counts, self.pieces.of_byte)
        return drawn.astype(np.int32), per_row(counts, sizes)


def sample_pieces(docs: DataFrame, model_path: str, seed: int = 1, sharpness: float = 0.3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A sampled segmentation of every text: (key, pieces, n_pieces, lossless).

    ``pieces`` are the model's ids; ``lossless`` says whether they decode to exactly the
    text, which was tried for every row. The same key, text and seed always give the same
    pieces, also for repeated rows. NULL and empty texts have the one piece for the blank
    that the model puts before a text; a NULL key draws like an empty one. There is one
    row per input row; other columns are dropped, whatever their names.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Pieces.load(model_path, sharpness))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(shared.value, seed)
        for batch in slices(batches, most=2_000_000):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            pieces, counts = sampler(texts, batch.column("name").to_pylist())
            ends = np.cumsum(counts)
            same = [shared.value.decode(pieces[e - n : e].tolist()) == t for t, n, e in zip(texts, counts, ends)]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(pieces))
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists, pa.array(same)], ["key", "pieces", "lossless"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(sample, f"key {kind}, pieces array<int>, lossless boolean").select(
        F.col("key").alias(key), "pieces", F.size("pieces").alias("n_pieces"), "lossless"
    )


def decode_pieces(encoded: DataFrame, model_path: str, key: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """The text of every row's pieces: (key, text). NULL pieces give NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces.load(model_path, 1.0))
    rows = encoded.select(F.col(key).alias("key"), F.col(pieces).alias("pieces"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if p is None else shared.value.decode(p) for p in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], ["key", "text"])

    return rows.mapInArrow(decode, f"key {rows.schema['key'].dataType.simpleString()}, text string").withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Sampled pieces of all documents; the model defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_pieces(read(spark, tables_dir, "documents"), path)
