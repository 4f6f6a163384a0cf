"""Groups of near-duplicates larger than one block are searched whole."""

import random

import pytest

from clicklens.llm import ngram_join


def classes(texts: list[str], width: int, percent: int) -> list[int]:
    """The smallest row each row reaches by links, found by comparing all pairs."""
    sets = [{tuple(w[i : i + width]) for i in range(len(w) - width + 1)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("edits", [(0, 2), (1, 4), (3, 7)])
def test_large_groups_equal_brute_force(spark, monkeypatch, edits):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 12)
    monkeypatch.setattr(ngram_join, "SHARED_TEXTS", 2)
    monkeypatch.setattr(ngram_join, "MOST_PAIRED", 3)
    rng = random.Random(edits[1])
    # Made-up copies of one text: the more words differ, the fewer of them link.
    base = [f"w{i}" for i in range(100)]
    texts = []
    for _ in range(160):
        copy = list(base) if rng.random() < 0.7 else base + [f"v{i}" for i in range(rng.randrange(40))]
        for _ in range(rng.randint(*edits)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(3)}"
        texts.append(" ".join(copy))
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = classes(texts, ngram_join.WIDTH, ngram_join.PERCENT)
    assert [r.component_id for r in sorted(found)] == expected
    assert edits[1] < 7 or len(set(expected)) > 20


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_only_shingles_of_several_prefixes_are_kept(spark, width, percent):
    # Made-up texts: the last two are alike, the others share no word.
    texts = [" ".join(f"w{i}-{k}" for k in range(60)) for i in range(200)]
    texts.append(texts[-1] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: len(r.prefix) for r in ngram_join._prefixes(docs, width, percent).collect()}
    assert len(kept) == 201 and kept[199] > 0 and kept[200] > 0
    assert sum(kept[i] for i in range(199)) < 20
