import os
import random

import pytest
from tokenizers import Tokenizer

from planlake.llm.token_counts import TokenCounter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def odd_texts():
    rng = random.Random(5)
    pieces = ["the", " hello", "  ", "\n\n", "\t", "aaaa", "don't", "'ll", "1234567", "!!!", "é", "ß", "日本語", "🙂", "\x1c", "\x85"]
    pieces += ["\xa0", " ", "​", "<|endoftext|>", "<|endo", "ing", "Z", "=====", "\r\n", "\x00", "é", "٣", "²"]
    texts = ["", " ", "a", "a" * 5000, "ab" * 3000, "<|endoftext|><|endoftext|>", " <|endoftext|> x"]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 60))) for _ in range(1500)]
    return texts + ["".join(rng.choice("abcdefghijklmnop") for _ in range(20_000))]


def test_counts_match_the_library(library):
    texts = odd_texts()
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(PATH).count(texts) == expected


def test_rows(spark, library):
    long = "word " * 2000
    rows = [(1, "hello world", 0), (2, None, 0), (2, None, 0), (3, "", 0), (4, long, 0), (None, "é", 0)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), PATH).collect()
    n = len(library.encode(long, add_special_tokens=False).ids)
    assert [tuple(r) for r in got] == [
        (1, 11, 2, False), (2, 0, 0, False), (2, 0, 0, False), (3, 0, 0, False), (4, 10_000, n, True), (None, 2, 1, False)
    ]
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
