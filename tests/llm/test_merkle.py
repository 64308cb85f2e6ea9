"""The dataset manifest against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm import lookups, merkle

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from below."""
    level, places, found = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, place in enumerate(places):
            other = place ^ 1
            found[i] += level[other:other + 1]
            places[i] = place // 2
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], found


def expected(rows: list[tuple]) -> dict:
    groups = {}
    for lang, *row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0)):
        groups.setdefault(lang, []).append(leaf(tuple(row)))
    subtrees = {lang: tree(leaves) for lang, leaves in groups.items()}
    root, above = tree([subroot for subroot, _ in subtrees.values()])
    return {(lang, leaf): (subroot, root, digest(*siblings, *top))
            for (lang, (subroot, below)), top in zip(subtrees.items(), above)
            for leaf, siblings in zip(groups[lang], below)}


@pytest.mark.parametrize("small", [10_000, 4])
def test_proofs_lead_to_the_root(spark, monkeypatch, small):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", small)
    monkeypatch.setattr(merkle, "BROADCAST_ROWS", small)
    sizes = {"en": 777, "de": 256, "é": 1, None: 3, "": 2, "-": 5}
    rows = [(lang, i * 10 + k, None if i % 5 == 0 else f"s{i}", "x" * (i % 7) + "ß")
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "lang string, doc_id long, source string, text string")
    proofs = merkle.prove(docs.select("lang", "doc_id", merkle.leaf_hash(COLUMNS).alias("leaf")), "lang", "doc_id", "leaf")
    found = merkle.check_proofs(proofs, "doc_id", "leaf", keep={"lang": "string", "leaf": "string", "subroot": "string",
                                                                "root": "string"}).collect()
    assert {(r.lang, r.leaf): (r.subroot, r.root, r.proof_sha256) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.folded_root == r.root for r in found)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", "t") for i in range(9)], "doc_id long, source string, text string")
    changed = merkle.leaf_hash(COLUMNS, {"text": F.when(F.col("doc_id") == 4, "T").otherwise(F.col("text"))})
    leaves = docs.select("source", "doc_id", merkle.leaf_hash(COLUMNS).alias("leaf"), changed.alias("seen"))
    proofs = merkle.prove(leaves, "source", "doc_id", "leaf")
    found = merkle.check_proofs(proofs, "doc_id", "seen", keep={"root": "string"}).collect()
    assert [r.doc_id for r in found if r.folded_root != r.root] == [4]


def test_repeated_null_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, None, None), (1, None, "b")],
                                 "doc_id long, source string, text string")
    leaves = docs.select("doc_id", "source", merkle.leaf_hash(COLUMNS).alias("leaf"))
    proofs = merkle.prove(leaves, "source", "doc_id", "leaf")
    found = merkle.check_proofs(proofs, "doc_id", "leaf", keep={"root": "string"}).collect()
    assert len(found) == 4 and all(r.folded_root == r.root for r in found)
    assert merkle.check_proofs(merkle.prove(leaves.limit(0), "source", "doc_id", "leaf"), "doc_id", "leaf").count() == 0
