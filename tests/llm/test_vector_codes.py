"""Vector codes and their metric trees against a plain search, on vectors made up here."""

import math
from collections import Counter

import numpy as np
import pytest

from barsmith.llm.ball_tree import assign, grow
from barsmith.llm.vector_codes import ENTRIES, PARTS, ROUNDS, encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key string, error string"


def plain_codes(rows):
    """(codes by id, errors by id, codebooks), one vector and one entry at a time."""
    kept = sorted((k, [math.floor(x * 1024) for x in v]) for k, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // PARTS
    parts = [[v[p * width:(p + 1) * width] for _, v in kept] for p in range(PARTS)]
    books = [part[:ENTRIES] for part in parts]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(ROUNDS):
        for p in range(PARTS):
            found = [nearest(x, books[p])[1] for x in parts[p]]
            for i in set(found):
                mine = [x for x, at in zip(parts[p], found) if at == i]
                books[p] = [*books[p][:i], [sum(c) // len(mine) for c in zip(*mine)], *books[p][i + 1:]]
    last = [[nearest(x, books[p]) for x in parts[p]] for p in range(PARTS)]
    codes = ["".join(f"{last[p][i][1]:02x}" for p in range(PARTS)) for i in range(len(kept))]
    errors = [sum(last[p][i][0] for p in range(PARTS)) for i in range(len(kept))]
    return Counter(zip([k for k, _ in kept], codes, errors)), books


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) / 8).astype(np.float32).tolist() for i in range(700)]
    same = vectors[5]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7]
    return [(i, v, i % 5 or None, "clash", "clash") for i, v in enumerate([*vectors, *[same] * 300, *odd])] + [(7, vectors[7], 2, "", "")]


def test_codes_equal_a_plain_search(spark, rows):
    codes, books = encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    expected, plain_books = plain_codes(rows)
    assert Counter((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == expected
    assert books.astype(int).tolist() == plain_books


def test_few_and_no_vectors(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    few, books = encode_vectors(frame.filter("vec_id < 3"))
    assert {r["vec_id"]: (r["code"], r["error"]) for r in few.collect()} == {0: ("0" * 8, 0), 1: ("01" * 4, 0), 2: ("02" * 4, 0)}
    assert books.shape == (PARTS, 3, 2)
    none, _ = encode_vectors(frame.limit(0))
    assert none.columns == codes_columns() and none.count() == 0


def codes_columns():
    return ["vec_id", "label", "code", "error"]


def test_balls_are_owned_whole_and_ties_go_to_the_lower_entry():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(-3, 3, (500, 3)), rng.integers(900, 910, (500, 3))]).astype(float)
    centres = np.array([[0, 0, 0], [905, 905, 905], [0, 0, 0], [1, 0, 0], [0, 1, 0]], float)
    found, whole = np.full(len(points), -1), 0
    for ball, rows, nearest in assign(grow(points), points, centres):
        found[rows], whole = nearest, whole + (len(rows) if ball is not None else 0)
    assert found.tolist() == ((points[:, None] - centres) ** 2).sum(2).argmin(1).tolist()
    assert whole >= 500
