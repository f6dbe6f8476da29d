"""Toxicity scores from a small subword model, trained here in numpy.

A word's vector is the mean of the vectors of its character n-grams, a passage's vector
the mean of its words, and a linear softmax on top gives the class. Vectors and softmax are
trained together. A misspelt word shares most n-grams with the word it stands for.
A document is as toxic as its worst passage, so a long text cannot hide a short insult.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.lookup import Numbered
from barsmith.llm.tables import read, slices

WORD = re.compile(r"[^\W_]+(?:[$@*!'][^\W_]+)*")
#: Words in a passage, lengths of n-grams, and the table they are hashed into.
PASSAGE, GRAMS, BUCKETS, SIZE = 32, (3, 4, 5), 1 << 18, 8
#: Labelled documents of each class that the model is fitted on, at most about.
SAMPLE = 3_000
REMEMBERED = 500_000
THRESHOLD = 0.7
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) for every n-gram of each word, its ends marked. There is no vector for
    whole words, so what marks a word must lie in n-grams that its misspellings share."""
    sizes = np.array([len(w) + 2 for w in words])
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    hashes, owners = [], []
    for n in GRAMS:
        inside = np.flatnonzero(owner[: len(codes) - n + 1] == owner[n - 1 :])
        h = np.full(len(inside), n, np.uint64)
        for i in range(n):
            h = (h ^ codes[inside + i]) * FACTOR
            h ^= h >> np.uint64(29)
        hashes.append(h)
        owners.append(owner[inside])
    return np.concatenate(owners), (np.concatenate(hashes) * FACTOR >> np.uint64(46)).astype(np.int32)


def passages(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words are cut into even passages of at most ``PASSAGE``: (first word of each, document of each)."""
    pieces = -(-counts // PASSAGE)
    doc = np.repeat(np.arange(len(counts)), pieces)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return (np.cumsum(counts) - counts)[doc] + nth * counts[doc] // pieces[doc], doc


@dataclass
class SubwordModel:
    """What each n-gram adds to the log-odds of class 1, after training."""

    weight: np.ndarray
    bias: float

    def of_words(self, words: list[str]) -> np.ndarray:
        owner, bucket = grams(words)
        return np.bincount(owner, self.weight[bucket], len(words)) / np.bincount(owner, minlength=len(words))


def train(texts: list[str], labels: np.ndarray, epochs: int = 24, rate: float = 0.5, seed: int = 3) -> SubwordModel:
    """Fit vectors and softmax by Adagrad, each document standing in by its worst passage so far."""
    rng = np.random.default_rng(seed)
    numbers, flat, counts = Numbered(), [], []
    for text in texts:
        before = len(flat)
        flat += map(numbers.__getitem__, WORD.findall(text.lower()))
        counts.append(len(flat) - before)
    flat, counts = np.array(flat, np.int64), np.array(counts)
    owner, bucket = grams(list(numbers))
    order = np.argsort(owner, kind="stable")
    bucket, of_word = bucket[order], np.bincount(owner)
    start = np.cumsum(of_word) - of_word
    first, doc = passages(counts)
    last = np.append(first[1:], len(flat))
    vectors, top, bias = rng.normal(0, 0.1, (BUCKETS, SIZE)), rng.normal(0, 0.5, (SIZE, 2)), np.zeros(2)
    seen_vectors, seen_top = np.full((BUCKETS, SIZE), 1e-6), np.full((SIZE, 2), 1e-6)
    heads = np.flatnonzero(np.diff(doc, prepend=-1))
    share = np.array([1 / max(1, np.count_nonzero(labels[doc[heads]] == c)) for c in (0, 1)])
    for _ in range(epochs):
        odds = vectors @ (top[:, 1] - top[:, 0])
        run = np.concatenate([[0], np.cumsum((np.add.reduceat(odds[bucket], start) / of_word)[flat])])
        score = (run[last] - run[first]) / (last - first)
        worst = np.lexsort((score, doc))[np.append(heads[1:], len(doc)) - 1]
        for batch in np.array_split(rng.permutation(worst), max(1, len(worst) // 128)):
            n = last[batch] - first[batch]
            row = np.repeat(np.arange(len(batch)), n)
            word = flat[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[batch], n)]
            m = of_word[word]
            at = bucket[np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m) + np.repeat(start[word], m)]
            row, part = np.repeat(row, m), np.repeat(1 / (m * n[row]), m)
            used, at = np.unique(at, return_inverse=True)
            bag = np.bincount(row * len(used) + at, part, len(batch) * len(used)).reshape(len(batch), len(used))
            mean = bag @ vectors[used]
            logits = mean @ top + bias
            wrong = np.exp(logits - logits.max(1, keepdims=True))
            wrong /= wrong.sum(1, keepdims=True)
            wrong[np.arange(len(batch)), labels[doc[batch]]] -= 1
            wrong *= (share[labels[doc[batch]]] * len(heads) / 2 / len(batch))[:, None]
            down, down_top = bag.T @ (wrong @ top.T), mean.T @ wrong
            seen_vectors[used] += down**2
            seen_top += down_top**2
            vectors[used] -= rate * down / np.sqrt(seen_vectors[used])
            top -= 0.2 * rate * down_top / np.sqrt(seen_top)
            bias -= 0.1 * rate * wrong.sum(0)
    return SubwordModel((vectors @ (top[:, 1] - top[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


class Scorer:
    """Scores whole texts; remembers the words already seen."""

    def __init__(self, model: SubwordModel):
        self.model, self.numbers, self.scores = model, Numbered(), np.zeros(0)

    def __call__(self, texts: list[str]) -> np.ndarray:
        if len(self.numbers) > REMEMBERED:
            self.numbers, self.scores = Numbered(), self.scores[:0]
        known, flat, counts = len(self.numbers), [], []
        for text in texts:
            before = len(flat)
            flat += map(self.numbers.__getitem__, WORD.findall(text.lower()))
            counts.append(len(flat) - before)
        if len(self.numbers) > known:
            self.scores = np.concatenate([self.scores, self.model.of_words(list(self.numbers)[known:])])
        out = np.zeros(len(texts))
        if flat:
            first, doc = passages(np.array(counts))
            run = np.concatenate([[0], np.cumsum(self.scores[np.array(flat)])])
            last = np.append(first[1:], len(flat))
            odds = (run[last] - run[first]) / (last - first) + self.model.bias
            heads = np.flatnonzero(np.diff(doc, prepend=-1))
            out[doc[heads]] = 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(odds, heads), -30, 30)))
        return out


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> SubwordModel:
    """A model fitted on about ``most`` labelled documents of each class at most, drawn by the hash of their id.

    Rows without a label are ignored. With no labelled row of a class there is nothing
    to tell apart, and every score is one half.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return SubwordModel(np.zeros(BUCKETS, np.float32), 0.0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = labels.where(F.when(F.col("toxic") == 1, draw < most * 1e6 / sizes[1]).otherwise(draw < most * 1e6 / sizes[0]))
    # The sample is bounded above, so it can be broadcast.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toArrow()
    return train(rows.column("text").to_pylist(), rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: SubwordModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability that a text is toxic: (key, score, predicted).

    Only the text counts. NULL texts and texts without words score 0. There is one row
    per input row, repeated rows included; other columns are dropped, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in slices(batches):
            scores = scorer([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(scores)], ["key", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double").select(
        F.col("key").alias(key), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def held_out(key: Column) -> Column:
    """A third of all documents, by the checksum of their id, from which no label is learnt."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model fitted on the labels of those not held out."""
    docs = read(spark, tables_dir, "documents")
    model = fit(docs, read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
