"""Places and masks of secrets against Python's own expressions, on made-up texts."""

import random
import re
import time

from barsmith.llm import secret_scan

#: Made-up parts of secrets and what may stand around them.
PARTS = ["token", "API_KEY", "secret", "password", " = ", ":", '"', "'", "é", "🎉", "\n", " ", "abcdefgh", "x9/+", "AKIA" + "B7" * 6, "AKIA", "0f" * 16, "c3",
         "ghp_" + "a1" * 18, "xoxb-1234567890", "sk_live_" + "9" * 16]


def expected(text):
    """All spans as (start, kind, end), sorted."""
    found = []
    for kind, (name, rule) in enumerate(secret_scan.RULES.items()):
        for m in re.finditer(rule, text, re.ASCII):
            if name != "assign" or len(m[2]) >= secret_scan.LEAST_VALUE:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def hidden(text, spans):
    out, at = "", 0
    for start, _, end in spans:
        if start >= at:
            out += text[at:start] + secret_scan.MASK
        at = max(at, end)
    return out + text[at:]


def test_places_and_masks_equal_plain_search(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.choice([5, 40, 1500]))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in secret_scan.find_secrets(docs).collect():
        assert [tuple(s) for s in row["spans"]] == expected(row["doc"]["text"])
    for row in secret_scan.without_secrets(docs).collect():
        assert row["text"] == hidden(texts[row["doc_id"]], expected(texts[row["doc_id"]]))


def test_a_hundred_thousand_secrets_in_one_text(spark):
    text = "token=abcdefgh12 é " * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    begun = time.monotonic()
    assert secret_scan.without_secrets(docs).first()["text"] == f"{secret_scan.MASK} é " * 100_000
    assert time.monotonic() - begun < 60
