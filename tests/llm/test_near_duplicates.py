"""Groups of near duplicates against a comparison of all pairs."""

import random

from venuelens.llm import near_duplicates


def groups(texts: list[str]) -> list[int]:
    """The smallest document that each one is linked with, by exact Jaccard similarity of all pairs."""
    shingles = []
    for text in texts:
        words = text.lower().split()
        shingles.append({" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = [*range(len(texts))]
    for b, own in enumerate(shingles):
        for a in range(b):
            if own and 100 * len(own & shingles[a]) >= 75 * len(own | shingles[a]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_copies_of_all_degrees_and_a_shared_passage(spark, table):
    # Copies of one text with ever more words changed, around and beyond the threshold, in several lengths,
    # and texts that are mostly one common passage.
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    texts = []
    for length in (30, 200, 700):
        base = [word() for _ in range(length)]
        for changes in [0, 0, *range(1, 40)]:
            copy = [*base]
            for place in draw.sample(range(length), min(length, changes * length // 400 + changes % 3)):
                copy[place] = word()
            texts.append(" ".join(copy))
    passage = [word() for _ in range(300)]
    texts += [" ".join([*passage, *(word() for _ in range(draw.randint(20, 160)))]) for _ in range(60)]
    got = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(table(texts)).collect()}
    want = groups(texts)
    assert [got[i] for i in range(len(texts))] == want
    assert 20 < len(set(want)) < len(texts) - 20
