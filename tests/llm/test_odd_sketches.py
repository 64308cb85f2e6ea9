"""Groups of overlapping documents against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tillroll.llm import lookups, odd_sketches


def components(texts: dict, percent: int, words: int = 5) -> dict:
    """Each id's smallest reachable id, by comparing all sets with all."""
    sets = {}
    for i, text in texts.items():
        tokens = (text or "").lower().split()
        sets[i] = {tuple(tokens[k:k + words]) for k in range(max(1, len(tokens) - words + 1))} if tokens else set()
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and label[i] > label[j] and 100 * len(a & b) >= percent * len(a | b):
                    label[i], changed = label[j], True
    return {i: (len(sets[i]), label[i]) for i in texts}


def made_up_texts() -> dict:
    rng = random.Random(5)
    texts = {}
    for family in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([5, 30, 90, 400]))]
        for _ in range(18):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5, 9]) * len(base) // 90):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
            texts[len(texts) * 7 % 1009] = " ".join(words)
    return texts


@pytest.mark.parametrize("tile", [1 << 20, 500])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(odd_sketches, "TILE_SHINGLES", tile)
    texts = made_up_texts() | {2000: None, 2001: "", 2002: " \n", 2003: "one two", 2004: "One  TWO", 2005: "two one"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n long").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in odd_sketches.overlap_groups(docs).collect()}
    assert found == components(texts, 85)


def test_rows_without_or_with_one_id(spark):
    text = "a tall ship left a quiet harbour one morning"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, "nobody else has these words at all"), (8, text)],
                                 "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in odd_sketches.overlap_groups(docs).collect())
    assert found == [(0, 0), (0, 3), (3, 3), (3, 3), (8, 3)]
    assert odd_sketches.overlap_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [10_000, 2])
def test_only_picked_rows_are_shuffled(spark, monkeypatch, most):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", most)
    rows = spark.range(3000).selectExpr("id", "cast(id as string) as text").union(spark.sql("select 7L, 'again' union all select null, 'none'"))
    lookup = spark.createDataFrame([(i, -i) for i in (7, 70, 700, 9999)], "id long, other long")
    shuffled = []
    monkeypatch.setattr(lookups, "join_splitting_hot_keys", lambda rows, *others, join=lookups.join_splitting_hot_keys: (
        shuffled.append(rows.count()), join(rows, *others))[1])
    found = lookups.pick(rows, lookup, "id", "text").select("id", "text", "other").collect()
    assert sorted(map(tuple, found)) == [(7, "7", -7), (7, "again", -7), (70, "70", -70), (700, "700", -700)]
    assert not shuffled if most > 4 else 4 <= shuffled[0] < 10
