"""Token counts of very long unbroken words, made up here, against the tokenizer library."""

import os
import random
import time

from tokenizers import Tokenizer

from barsmith.llm.token_counts import Counter, Merges

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_long_words_count_as_in_the_library():
    rng = random.Random(8)
    texts = ["a" * 777, "ab" * 900 + "a", "=" * 5000]
    for letters in ("ab", "aeinorst", "abcdefghijklmnopqrstuvwxyz", "中文字国大é"):
        texts += ["".join(rng.choices(letters, k=rng.randint(500, 3000))) for _ in range(12)]
    texts.append(" ".join(texts))
    expected = [len(e.ids) for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    assert Counter(Merges.load(PATH))(texts).tolist() == expected


def test_a_word_of_a_hundred_thousand_letters_takes_seconds():
    counter = Counter(Merges.load(PATH))
    word = "".join(random.Random(9).choices("aeiounrstlmdcphgybfvkwxzqj", k=100_000))
    begun = time.monotonic()
    assert 0 < counter([word])[0] < len(word)
    assert time.monotonic() - begun < 10
