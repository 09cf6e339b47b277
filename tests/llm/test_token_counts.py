"""Token counts by transducers against the tokenizer library itself."""

import os
import random

import pytest
import tokenizers

from venuelens.llm import token_counts

# Made-up scraps whose seams are where pieces and subwords are decided.
SCRAPS = ["'", "'s", "'re", "'v", "'ll", "t", "l", "e", " ", "  ", "\n", "\t", " ", "　", "7", "42", "!", "...", "the", "ing", "é", "日本", "\U0001f600", "ᲊ", "\U00010d40", "<|endoftext|>", "<|endof", "\x00"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    own = tokenizers.Tokenizer.from_file(path)
    return lambda texts: [len(found.ids) for found in own.encode_batch([text or "" for text in texts], add_special_tokens=False)]


def test_same_counts_as_the_library(path, library, monkeypatch):
    draw = random.Random(3)
    texts = ["".join(draw.choices(SCRAPS, k=draw.randint(0, 60))) for _ in range(5000)]
    counter = token_counts.TokenCounter(path)
    assert counter.count(texts).tolist() == library(texts)
    # Walks and states that end inside texts, and forgotten pieces, change nothing.
    monkeypatch.setattr(token_counts, "WALK", 50)
    monkeypatch.setattr(token_counts, "MOST_STATES", 100)
    again = token_counts.TokenCounter(path)
    assert again.count(texts[:500]).tolist() == library(texts[:500])
    assert again.count([]).tolist() == []


def test_table(spark, table, path, library):
    texts = [None, "", "one two", "one two", "a " * 600, "x" * 300_000, " " * 5000, "word " * 50_000]
    got = sorted(token_counts.count_tokens(table(texts), path, 512).collect())
    want = [(i, len((text or "").encode()), n, n > 512) for i, (text, n) in enumerate(zip(texts, library(texts)))]
    assert [tuple(row) for row in got] == want
    assert token_counts.count_tokens(table(texts).limit(0), path, 512).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
