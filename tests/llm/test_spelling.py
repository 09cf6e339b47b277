"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from venuelens.llm import spelling


def near(a: str, b: str) -> bool:
    """Exactly one letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, found = {}, {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= spelling.LEAD * n else None
        found[word] = len(others)
    out = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, n, found[word], counts.get(forms[word]))
    return out


def groups(df) -> dict[str, tuple]:
    return {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in spelling.spelling_groups(df).collect()}


def test_all_pairs(spark):
    # Few letters make many neighbours, double letters and ties; long words take the hashed rotations.
    draw = random.Random(8)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(400)}
    for size in (63, 64, 65, 66, 300):
        base = "".join(draw.choices("ab", k=size))
        words |= {base, base[:20] + "c" + base[21:], base[:-1], base[:30] + base[31:], "a" + base, base + base[-1]}
    counts = {word: draw.choice((1, 2, 3, 3, 4, 7, 15, 40)) for word in sorted(words)}
    rows = [(word,) for word, n in counts.items() for _ in range(n)]
    kept = {word: n for word, n in counts.items() if len(word) >= spelling.SHORTEST and n >= spelling.RAREST}
    assert groups(spark.createDataFrame(rows, "word string")) == expected(kept)


def test_words_of_texts(table):
    texts = [None, "", "123 -- !", "Hello, HELLO hello! Straße×", "hello hélas", "x" * 100_000, "hello " * 3]
    runs = spelling.letter_runs(table(texts).drop("word"))
    found = Counter(row.run for row in runs.collect())
    assert found == {"hello": 7, "straße×": 1, "hélas": 1, "x" * 100_000: 1}
    assert groups(runs.withColumnRenamed("run", "word")) == {"hello": (None, "hello", 7, 0, None)}
    assert groups(runs.withColumnRenamed("run", "word").limit(0)) == {}


def test_a_very_long_word_that_repeats(table):
    long = "ab" * 50_000
    runs = spelling.letter_runs(table([long] * 3 + [long + "c"] * 6).drop("word")).withColumnRenamed("run", "word")
    assert groups(runs) == {long: (long + "c", long + "c", 3, 1, 6), long + "c": (None, long + "c", 6, 1, None)}
