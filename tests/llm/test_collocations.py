"""Phrase counts and scores against plain Python over the same made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillroll.llm import collocations

SCHEMA = "doc_id long, lang string, text string, phrase string"


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for _, lang, text, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in range(1, 6):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        gone = {p[i:j] for p, c in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and c >= f[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in gone:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = random.Random(11)
    vocabulary = ["The", "tall", "ship", "left", "É", "\x1fa", "harbour", "xY", "ß", " "] + [f"w{i}" for i in range(30)]
    passage = "the tall ship left a quiet harbour and, bound for\tislands  that no chart had shown"
    rows = []
    for i in range(300):
        words = [rng.choice(vocabulary[:rng.choice([4, 40])]) + rng.choice(["", "", "", "", ".", ", ", "\n", " !"]) for _ in range(rng.randrange(120))]
        rows.append((i, rng.choice(["en", "en", "de", None]), " ".join(words) + (passage if i % 3 else ""), "x"))
    return rows + [(900, "en", None, "x"), (901, None, "", None), (902, "und", "the the the the the the", "x"), (902, "en", " .\n", "x")]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 8)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for least, top in ((12, 2000), (5, 40)):
        found = sorted(tuple(r) for r in collocations.collocations(docs, least, top).collect())
        assert found == expected(rows, least, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_every_phrase_begins_in_one_chunk():
    text = " ".join(f"w{i % 977}" for i in range(5000)).encode()
    parts = [(own, chunk.split()) for _, own, chunk in collocations.chunks([text, b"", text])]
    assert [w for own, words in parts for w in words[:own]] == 2 * text.decode().split()
    assert len({tuple(words) for _, words in parts}) <= len(parts) // 2 and len(parts) > 50


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, l, r = 9_000_000_000_123, 8_000_000_000_000_017, 9_100_000_000_001, 9_200_000_000_003
    row = spark.range(1).select(F.lit(a).alias("a"), F.lit(n).alias("n"), F.lit(l).alias("l"), F.lit(r).alias("r"))
    assert row.select(collocations.score("a", "n", "l", "r").alias("s")).first().s == 1000 * a * n // (l * r)
