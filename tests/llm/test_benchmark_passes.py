"""A benchmark that takes several passes gives what one pass gives, on texts made up here."""

import random

from barsmith.llm import decontamination


def test_several_passes_equal_one(spark, monkeypatch):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(400)]
    items = [(str(i), " ".join(rng.choices(words, k=rng.choice([3, 20, 60])))) for i in range(30)]
    docs = [(i, " ".join([*rng.choices(words, k=20), *rng.choice(items)[1].split()[:18], rng.choice(words), rng.choice(items)[1]])) for i in range(60)]
    docs += [(60, None), (61, ""), (61, docs[0][1])]
    docs, items = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string")

    def found():
        return sorted(map(str, decontamination.find_passages(docs, items).collect()))

    once = found()
    monkeypatch.setattr(decontamination, "PASS_WORDS", 250)
    assert len(list(decontamination.blocks(items, 13, "item_id", "text"))) > 2
    assert found() == once
