"""Near-duplicate, passage and search operators against brute force on small made-up rows."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import components, decontamination, exact_search, line_dedup, simhash_dedup

DOCS = "doc_id long, text string, component_id string"
PASSAGE = "one morning the tall ship left a quiet harbour bound for islands that no chart had ever shown to sailors"


def test_fingerprint_counts_every_shingle():
    words = "a b c a b c a b c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(8)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 8)
    assert simhash_dedup.fingerprint(b"A b\tc a  b c a b c D") % 2 ** 64 == expected
    assert simhash_dedup.fingerprint(b"Ab cd") % 2 ** 64 == xxhash.xxh64_intdigest("ab cd", 42)
    assert simhash_dedup.fingerprint(b" \n") == 0


def test_tiles_find_every_link(spark):
    random = np.random.default_rng(3)
    prints = random.integers(0, 2 ** 64, 60, dtype=np.uint64)
    for _ in range(240):
        flips = np.uint64(sum(1 << int(b) for b in random.choice(64, random.integers(0, 6), replace=False)))
        prints = np.append(prints, random.choice(prints) ^ flips)
    prints = np.unique(prints)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    expected = np.arange(len(prints))
    while True:
        least = np.array([expected[row].min() for row in near])
        if (least == expected).all():
            break
        expected = least
    rows = spark.createDataFrame([(i, int(p.astype(np.int64))) for i, p in enumerate(prints)], "id long, print long")
    found = components.connected_components(simhash_dedup.links(rows, 3, tile=16)).collect()
    labels = {r.node: r.component for r in found}
    assert [labels.get(i, i) for i in range(len(prints))] == expected.tolist()


def test_components_of_a_chain_a_ring_and_nothing(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 52), (52, 50), (52, 50), (60, 60)]
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 50 for i in (50, 51, 52)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_with_odd_rows(spark):
    rows = [(5, PASSAGE, "x"), (2, PASSAGE.upper(), None), (7, None, "y"), (9, "", "z"), (11, "something else", "z"),
            (None, PASSAGE, "n"), (5, PASSAGE, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    groups = {(r.doc_id, r.component_id) for r in simhash_dedup.simhash_groups(docs).collect()}
    assert groups == {(5, 2), (2, 2), (7, 7), (9, 7), (11, 11), (None, 2)}
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 7, 11]
    assert simhash_dedup.simhash_groups(docs.limit(0)).count() == 0


def test_repeated_lines_go_but_for_the_first(spark):
    block = "".join(f"a shared line number {i} of the passage\n" for i in range(12))
    texts = {1: "own first line\n" + block + "own last line", 2: "another start\nand more\n" + block + "tail",
             3: "only one line", 4: None, 5: "", 6: "x\ny\nz"}
    docs = spark.createDataFrame([(k, t, "c") for k, t in texts.items()], "doc_id long, text string, cut_lines string")
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert {k: v for k, v in out.items() if k != 2} == {k: v for k, v in texts.items() if k != 2}
    assert out[2] == "another start\nand more\ntail"
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_single_repeated_lines_stay(spark):
    texts = ["one\nReferences\n\nalpha", "two\nReferences\n\nbeta", "three\n\n \n\nReferences", "x\n\nx\n\nx\n\nx", "alpha\n\nReferences\n\ny"]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == dict(enumerate(texts)) | {3: "x\n\nx\n\n"}


def test_blank_lines_inside_a_passage_go_with_it(spark):
    texts = ["a\n\nfirst line\n\nsecond line\n\nb", "c\n\nfirst line\nsecond line\n\nd"]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {0: texts[0], 1: "c\n\nd"}


def test_short_passages_go_from_every_later_copy(spark):
    passages = {n: "".join(f"{PASSAGE} {n} {i} {PASSAGE} {PASSAGE}\n" for i in range(n)) for n in range(2, 6)}
    rows = [(10 * n + k, f"before {n} {k}\n{p}after {n} {k}") for n, p in passages.items() for k in range(10)]
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {i: t if i % 10 == 0 else f"before {i // 10} {i % 10}\nafter {i // 10} {i % 10}" for i, t in rows}


def test_repeats_within_a_text_and_lines_with_one_digest(spark):
    rows = [(1, "a\na\na\na\na\nb\n\n\n\nc\nd"), (2, "x\nb\n\n\n\nc\ny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.text for r in line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()] == ["a\na\nb\n\n\n\nc\nd", "x\ny"]
    assert line_dedup.repeated_windows(docs, digest=lambda line: b"one").count() == 0


def test_a_repeated_row_keeps_its_only_text(spark):
    text = "".join(f"line {i} of a text that stands in one document\n" for i in range(8))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "start\n" + text)], "doc_id long, text string")
    out = sorted((r.doc_id, r.text) for r in line_dedup.remove_repeated_lines(docs).collect())
    assert out == [(1, text), (1, text), (2, "start\n")]


def test_windows_cover_all_lines_and_resist_shifts():
    lines = [b"line %d\n" % i for i in range(60)]
    windows = line_dedup.windows(b"".join(lines))
    assert [i for i, _ in windows] == list(range(59))
    assert line_dedup.windows(b"new\n" + b"".join(lines))[1:] == [(i + 1, w) for i, w in windows]


def test_passages_are_found_whatever_their_case_and_marks(spark):
    noise = " ".join(f"filler{i}" for i in range(80))
    changed = PASSAGE.split()
    changed[0] = "this"
    rows = [(1, f"{noise} {PASSAGE.upper()}! {noise}", "a"), (2, noise, "b"), (3, " ".join(changed), "c"), (4, None, "d"),
            (5, "", "e"), (6, " ".join(reversed(PASSAGE.split())), "f"), (7, PASSAGE.replace(" ", ",\n"), "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaking_id string")
    items = spark.createDataFrame([(1, PASSAGE), (2, "too short"), (3, None), (1, PASSAGE)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, items).collect()}
    assert set(found) == {1, 3, 7} and found[1].start == 80 and found[1].similarity == 1.0
    assert 0.8 <= found[3].similarity < 1
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [2, 4, 5, 6]
    assert decontamination.find_passages(docs, items.limit(0)).count() == 0


def test_partly_changed_passages_are_found_down_to_the_least_similarity(spark):
    random = np.random.default_rng(6)
    items = [[f"w{n}" for n in random.integers(0, 5000, size)] for size in random.integers(14, 60, 300)]
    changed = []
    for words in items:
        new = (len(words) - 4) // 5  # as many last words replaced as leave 80% of the shingles
        changed.append(words[:len(words) - new] + [f"x{k}" for k in range(new)])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(changed)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).where("doc_id = item_id")
    assert found.count() == len(items) and found.where("distance > 14").count() > 0


def test_search_equals_brute_force_with_ties(spark):
    random = np.random.default_rng(5)
    vectors = random.integers(-3, 4, (90, 6)) / 64
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(200, None), (201, [0.1, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [0.5] * 6)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_search.top_k(table, F.col("vec_id") % 20 == 0, k=7).collect()}
    whole = np.floor(64 * vectors.astype(np.float32).astype(float))
    for q in range(0, 90, 20):
        best = sorted(((-int(whole[i] @ whole[q]), i) for i in range(90) if i != q))[:7]
        assert [found[q, k + 1] for k in range(7)] == [(i, -s) for s, i in best]
    assert len(found) == 35
