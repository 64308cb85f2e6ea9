"""Near product names against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from tillroll.operators import names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def expected(rows: list[tuple]) -> set:
    counts = Counter((code, name) for code, name in rows if code is not None and name is not None)
    found = set()
    for (code, name), n in counts.items():
        near = [(-m, distance(name.upper(), other.upper()), other) for (c, other), m in counts.items() if c == code and m > n]
        near = sorted(x for x in near if x[1] <= 2)
        if near:
            found.add((code, name, n, near[0][2], -near[0][0], near[0][1]))
    return found


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    bases = ["RED MUG", "Red mug", "A", "", "AB", "CAFÉ SIGN", "LARGE WOODEN HEART WITH RIBBON " * 9, "SET OF 3 TINS"]
    rows = [("p", None), (None, "RED MUG")]
    for _ in range(500):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2, 3])):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randrange(2)] = rng.choice(["", "x", "É", " "])
        rows += [(rng.choice(["p", "q"]), "".join(text))] * rng.choice([1, 2, 5])
    df = spark.createDataFrame(rows, "stock_code string, description string")
    assert {tuple(r) for r in names.product_name_variants(df).collect()} == expected(rows)
    assert names.product_name_variants(df.limit(0)).count() == 0


def test_parts_are_numbers_without_the_names(spark):
    df = spark.createDataFrame([("p", 1, 2, "RED MUG"), ("p", 2, 1, "RED MUGS")], "stock_code string, id long, lines long, upper string")
    assert {kind for _, kind in names._parts(df, 2, 2).dtypes} == {"bigint"}
