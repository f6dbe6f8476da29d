"""The audit of filter orders against running the filters one after the other."""

import random
from itertools import permutations

from barsmith.llm.filter_audit import audit_filters, count_words

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def fails(letter, doc, docs):
    text = doc[1] or ""
    words = text.encode().split()
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": doc[0] is not None and any(d[0] is not None and d[0] < doc[0] and (d[1] or "") == text for d in docs),
    }[letter]


def plain_audit(docs, labels):
    marks, out, removed_by = {}, {}, {}
    for key, quality, toxic in (row for row in labels if row[0] is not None):
        good, bad = marks.get(key, (False, False))
        marks[key] = (good or quality == 1, bad or toxic == 1)
    failed = [{x for x in "ABCDE" if fails(x, d, docs)} for d in docs]
    for part in {d[2] or "" for d in docs}:
        mine = [(d, f) for d, f in zip(docs, failed) if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [d for d, f in left if letter in f]
                left = [(d, f) for d, f in left if letter not in f]
                redundant = sum(letter in f for _, f in mine) - len(gone)
                lost = [marks.get(d[0], (False, False)) for d in gone]
                out[part, order, step] = [len(left), len(gone), redundant, sum(f == {letter} for _, f in mine),
                                          sum(g for g, _ in lost), sum(t for _, t in lost)]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_filters_run_in_order(spark):
    rng = random.Random(2)
    words = ["one", "Two", "ONE", "é", "#", "three", "𝒳", "a b"]
    texts = [None, "", " \t\n", *[" ".join(rng.choice(words[:rng.choice([3, 8])]) + str(rng.randint(0, m)) for _ in range(n))
                                  for n in (5, 199, 200, 260, 300) for m in (1, 90, 9999)]]
    docs = [(i, rng.choice(texts), rng.choice(["x", "y", None, ""])) for i in range(120)]
    docs += [(None, "", "x"), (None, "", "x"), docs[0], docs[0], (3, docs[3][1], "z")]  # missing ids and repeated rows
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(0, 1, None), (None, 1, 1)]
    got = audit_filters(
        spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, source string, mask string, n int").repartition(4),
        spark.createDataFrame([(*r, "clash") for r in labels], "doc_id long, quality int, toxic int, source string"),
    )
    assert got.columns == COLUMNS
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == plain_audit(docs, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_words_of_long_texts_are_counted_across_runs():
    text = b"\n".join(b"word%d" % (i % 1000) for i in range(600_000))
    assert count_words(text) == (600_000, 1000) and count_words(b" \n") == (0, 0)
