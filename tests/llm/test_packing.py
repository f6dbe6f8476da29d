"""Packed sequences: every token is there once, nothing overlaps, and sequences are few."""

import os
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from barsmith.llm.packing import cut, pack_documents
from barsmith.llm.packing_plan import plan

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts, odd ones among them: NULL, empty, blank, special strings, repeated rows, a missing id, a long text.
ROWS = [(1, None), (2, ""), (3, "  \n\t "), (4, "a <|endoftext|>b é中🎉 ²½"), (4, "a <|endoftext|>b é中🎉 ²½"), (None, "no id"),
        (6, "one two  three\n\n" * 900), *[(10 + i, "word " * (i * 7)) for i in range(60)]]


def ids(text):
    return [*Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("size", [64, 2048])
def test_every_document_is_packed_whole(spark, size):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in ROWS], "doc_id long, text string, ids string, offset int").repartition(3)
    pieces = pack_documents(docs, PATH, size).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= size
    expected = Counter()
    for key, text in ROWS:
        tokens = ids(text)
        cuts = cut(len(tokens), size)
        expected.update((key, i, lo, tuple(tokens[lo:hi])) for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((p["doc_id"], p["piece"], p["start"], tuple(np.frombuffer(p["ids"], "<u4").tolist())) for p in pieces) == expected


def test_no_documents_give_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_only_the_first_piece_may_be_shorter():
    assert cut(1, 10) == [0, 1] and cut(10, 10) == [0, 10] and cut(25, 10) == [0, 5, 15, 25] and cut(30, 10) == [0, 10, 20, 30]


@pytest.mark.parametrize("lengths", [
    lambda rng: rng.randint(1, 2048),
    lambda rng: int(min(2048, rng.lognormvariate(6, 1)) + 1) % 2048 + 1,
    lambda rng: rng.choice([700, 700, 690, 650, 1400, 30]),
    lambda rng: 1500,
])
def test_plans_hold_every_item_and_use_no_more_sequences_than_plain_best_fit(lengths):
    rng = random.Random(5)
    items = [lengths(rng) for _ in range(20_000)]
    counts = np.bincount(items, minlength=2049)
    runs = plan(counts, 2048)
    held = Counter()
    for run in runs:
        assert sum(run.lengths) <= 2048
        for n in run.lengths:
            held[n] += run.repeats
    assert held == {n: c for n, c in enumerate(counts.tolist()) if c}
    rooms = []
    for n in sorted(items, reverse=True):
        at = bisect_left(rooms, n)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else 2048) - n)
    assert sum(r.repeats for r in runs) <= len(rooms)
