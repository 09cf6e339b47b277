"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from venuelens.llm import search


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]


def ranked(texts: list[str | None], queries: list[str | None]) -> list[tuple]:
    docs = [Counter(terms(text)) for text in texts]
    lengths = [doc.total() for doc in docs]
    documents, total = sum(n > 0 for n in lengths), sum(lengths)
    out = []
    for number, query in enumerate(queries):
        scores = []
        for i, (doc, n) in enumerate(zip(docs, lengths)):
            score = 0
            for term in terms(query):
                if doc[term]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(term in other for other in docs) + 1)))
                    score += weight * (10**9 * doc[term] // (1000 * doc[term] + 8 * (25 + 75 * n * documents // total)))
            if score:
                scores.append((-score, i))
        out += [(number, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[: search.BEST], 1)]
    return out


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    some = [" ".join(draw.choices(["red", "Green,", "blue", "x1", "été", "日本", "rare-word"], k=draw.randint(1, 30))) for _ in range(60)]
    return [None, "", "--", *some, *["red green"] * 25, "blue " * 20_000]


QUERIES = ["red", "Green green BLUE", None, "", "unknown", "rare été x1 日本 red", "red " * 50]


@pytest.mark.parametrize("sizes", [{}, {"TILE_QUERIES": 2, "TILE_TERMS": 2, "TILE_DOCS": 7}, {"BLOCK_TERMS": 2}, {"EXACT_BELOW": 10**9}])
def test_same_ranks(spark, table, texts, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(search, name, value)
    queries = spark.createDataFrame([(i, query) for i, query in enumerate(QUERIES)], "item long, text string")
    got = search.search(table(texts), queries.union(queries), "item").collect()
    assert sorted(tuple(row) for row in got) == ranked(texts, QUERIES)


def test_nothing_to_search(spark, table, texts):
    queries = spark.createDataFrame([(1, "red")], "item long, text string")
    assert search.search(table(texts).limit(0), queries, "item").count() == 0
    assert search.search(table(texts), queries.limit(0), "item").count() == 0
    assert search.search(table([None, ""]), queries, "item").count() == 0


def test_products_stay_exact():
    draw = np.random.default_rng(1)
    weights, impacts = draw.integers(0, 2**42, (3, 50)), draw.integers(0, search.MOST_IMPACT, (50, 4))
    assert (search.exact_product(weights.astype(float), impacts.astype(float)) == weights @ impacts).all()
