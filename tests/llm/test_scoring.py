"""Counting, scoring and sampling operators: exact libraries, brute force and held-out rows as the measure."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hidden_markov, license_scan, piece_sampling, site_quality, token_counts, toxicity

ODD_TEXTS = [None, "", " ", "a", "Hello  world\n\tfoo", "it's 漢字 ☃ 𝔘 ½²", "x<|endoftext|>y", "\x1c\x85\xa0 é", "ab " * 3000]


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def texts_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("other"))


def test_licenses(spark):
    texts = ["Released under the MIT License. MIT license mit", license_scan.TEMPLATES["bsd"].upper(), None,
             "word " * 500 + license_scan.TEMPLATES["mpl"].replace("Form", "x"), "the license of permission"]
    out = {r.doc_id: r for r in license_scan.scan_licenses(texts_of(spark, texts)).collect()}
    assert (out[0].n_words, out[0].n_base, out[0].first_word, out[0].last_word) == (8, 2, 3, 5)
    assert out[0].base_labels == out[0].labels == "mit" and out[0].score == 1
    assert (out[1].n_base, out[1].first_word, out[1].base_labels, out[1].labels) == (0, None, "", "bsd")
    assert out[3].labels == "mpl" and 0.8 <= out[3].score < 1
    assert [(out[i].labels, out[i].score) for i in (2, 4)] == [("", 0.0)] * 2


def test_many_notices_in_a_long_text():
    words = [b"mit", b"license"] * 500_000
    places = license_scan.phrase_places(words, {"mit license": "mit", "license mit": "other"})
    assert sorted(p for p, _ in places) == list(range(999_999)) and places[7] == (14, "mit")


def test_templates_equal_plain_containment():
    random = np.random.default_rng(5)
    templates = {str(k): " ".join(f"w{i}" for i in random.choice(40, 12)) for k in range(8)}
    index = license_scan.TemplateIndex(templates, {b"w%d" % i: int(random.integers(1, 9)) for i in range(30)}, 0.8)
    found = 0
    for _ in range(500):
        words = [b"w%d" % i for i in random.choice(40, random.integers(1, 60))]
        blocks = [set(words[at:at + 24]) for at in range(0, max(1, len(words) - 12), 12)]
        shares = {k: max(len(set(t.encode().split()) & b) / len(set(t.split())) for b in blocks) for k, t in templates.items()}
        expected = {k: s for k, s in shares.items() if s >= 0.8}
        assert index.matches(words) == pytest.approx(expected)
        found += len(expected)
    assert found > 20


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    out = {r.doc_id: r for r in token_counts.count_tokens(texts_of(spark, ODD_TEXTS), path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (out[i].n_tokens, out[i].n_bytes, out[i].over_limit) == (expected, len((text or "").encode()), expected > 1024)


def test_segmentations_are_distinct_and_decode_to_the_text(spark):
    path = tokenizer("piece_bpe_32k.model")
    rows = piece_sampling.sample_segmentations(texts_of(spark, ODD_TEXTS), path, samples=3, decoded="again")
    seen = {}
    for r in piece_sampling.decode_pieces(rows, path).collect():
        assert r.decoded == r.again == (ODD_TEXTS[r.doc_id] or "")
        assert 0 < r.inclusion <= 1 and r.log_prob <= 0
        seen.setdefault(r.doc_id, []).append(tuple(r.pieces))
    assert len(seen) == len(ODD_TEXTS) and all(len(set(s)) == len(s) for s in seen.values())
    assert len(seen[0]) == 1 and len(seen[4]) == 3


def test_samples_follow_the_distribution_without_replacement():
    words, n = piece_sampling.vocabulary(tokenizer("piece_bpe_32k.model"), 0.3), 4000
    rows = list(piece_sampling.segment(range(n), ["tion"] * n, words, 2))
    p = {tuple(r[4].tolist()): math.exp(r[2]) for r in rows}
    for rank, chance in ((1, p), (2, {b: sum(p[a] * p[b] / (1 - p[a]) for a in p if a != b) for b in p})):
        drawn = [tuple(r[4].tolist()) for r in rows if r[1] == rank]
        assert all(abs(drawn.count(x) / n - chance[x]) < 0.05 for x in p)
    # Weighted by inclusion, the kept probability adds up to one on average.
    assert abs(sum(math.exp(r[2]) / r[3] for r in rows) / n - 1) < 0.05


def test_forward_and_expected_counts_equal_the_plain_recursion():
    random = np.random.default_rng(1)
    model = hidden_markov.Model(random.dirichlet(np.ones(3)), random.dirichlet(np.ones(3), 3), random.dirichlet(np.ones(7), 3).T)
    sizes = np.array([1, 5, 200, 64, 65])
    symbols = random.integers(0, 7, sizes.sum())
    total, _, _ = hidden_markov.forward(model, hidden_markov.Stretches(symbols, sizes), len(sizes))
    emitted, at = np.zeros((7, 3)), 0
    for i, n in enumerate(sizes):
        o, at = symbols[at:at + n], at + n
        ahead = [model.start * model.emit[o[0]]]
        for x in o[1:]:
            ahead.append(ahead[-1] @ model.step * model.emit[x])
        assert math.isclose(math.log(ahead[-1].sum()), total[i], rel_tol=1e-9)
        back = np.ones(3)
        for t in reversed(range(n)):
            emitted[o[t]] += ahead[t] * back / ahead[-1].sum()
            back = model.step @ (model.emit[o[t]] * back)
    assert np.allclose(emitted, hidden_markov.expected_counts(model, symbols, sizes)[2])


def test_training_reads_all_texts(spark):
    # Two kinds of made-up texts, each longer than those the start values come from.
    texts = [" ".join(f"{kind}{(i * k) % 7}" for k in range(6000)) for i in range(1, 7) for kind in "ab"]
    assert min(map(len, texts)) > 0.8 * hidden_markov.START_BYTES
    docs = texts_of(spark, texts)
    out = hidden_markov.score_likelihood(docs, F.lit(True), states=2).collect()
    # The model knows which kind a text is of; independent words don't, which costs one bit a word.
    assert all(r.score - r.base_score > 0.9 * 6000 * math.log10(2) for r in out)
    assert hidden_markov.score_likelihood(docs.limit(0), F.lit(True)).count() == 0
    assert all(r.n_known == 0 for r in hidden_markov.score_likelihood(docs, F.lit(False)).collect())


@pytest.mark.parametrize("symbols, known", [(2, 2), (1, 9), (9, 9), (0, 0)])
def test_likelihood_of_known_and_unknown_words(spark, symbols, known):
    texts = ["a b a", "A  c", None, "b zz zz", "a"]
    docs = texts_of(spark, texts)
    out = {r.doc_id: r for r in hidden_markov.score_likelihood(docs, F.col("doc_id") < 3, states=2, symbols=symbols, known_words=known).collect()}
    count = {"a": 3, "b": 1, "c": 1, "": 3}  # training words and the ends of three texts
    for i, text in enumerate(texts):
        tokens = (text or "").lower().split() + [""]
        assert out[i].n_tokens == len(tokens) and out[i].train_tokens == 8
        assert out[i].n_known == sum(t in count for t in tokens)
        assert math.isclose(out[i].base_score, sum(math.log10((count.get(t, 0) + 0.5) / (8 + 0.5 * 5)) for t in tokens))
        assert out[i].score < 0


def test_quality_learns_style_and_shrinks_small_sites(spark):
    good = [(i, f"The committee met again on day {i} and agreed to publish its notes in full.", "good.example", "a") for i in range(60)]
    bad = [(100 + i, "BUY!! NOW!! " * (5 + i), "bad.example", "a") for i in range(40)]
    odd = [(200, None, None, None), (201, "", "new.example", None)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, source string, lang string")
    labels = docs.where("doc_id < 200 and doc_id % 2 = 0").selectExpr("doc_id", "int(doc_id < 100) as quality")
    model = site_quality.train(docs, labels)
    kept = {r.doc_id for r in site_quality.keep_good(docs, model).collect()}
    assert kept & set(range(200)) == set(range(60))
    shares = {r.source: r.s for r in site_quality.score_quality(docs, model).select("source", F.col("quality.site_share").alias("s")).collect()}
    assert shares["bad.example"] < shares["new.example"] < shares["good.example"]
    # The only document of a site says nothing about it: its share is the corpus's.
    plain = docs.where("source <> 'new.example'")
    lone = [plain.union(spark.createDataFrame([(300, text, "lone.example", "a")], plain.schema)) for text in (good[0][1], bad[0][1])]
    of_lone = [site_quality.score_quality(d, model).where("doc_id = 300").first().quality.site_share for d in lone]
    assert abs(of_lone[0] - of_lone[1]) < 0.02
    assert site_quality.keep_good(docs.limit(0), model).count() == 0


def test_misspelt_terms_and_quotations():
    # Made-up lexicon and sentences for the test.
    matcher = toxicity.Matcher(toxicity.Lexicon({"moron": 0.9, "stup*": 0.8}, {"plain": 1, "quoted": 0.2, "misspelt": 0.9, "misspelt quoted": 0.1}))
    assert matcher.score(b"you moron") == pytest.approx(0.9)
    for word in ("morom", "morron", "mron", "mmoron", "moro"):
        assert matcher.hits(word.encode())[0][1] == "misspelt", word
    assert matcher.hits(b"maroun marine mor") == []
    assert matcher.score(b"Stupidly") == pytest.approx(0.8)
    assert matcher.score(b'They wrote that "he is a moron" in the report') == pytest.approx(0.18)


def test_misspellings_equal_plain_edits():
    # Made-up terms; short ones are matched exactly, whatever longer ones the lexicon holds.
    random = np.random.default_rng(3)
    terms = {"".join(random.choice(list("abc"), n)): float(n) / 10 for n in (3, 4, 5, 5, 6, 6, 7)}
    matcher = toxicity.Matcher(toxicity.Lexicon(terms))

    def edits(t: str) -> set[str]:
        cuts = [(t[:i], t[i:]) for i in range(len(t) + 1)]
        return {a + c + b[k:] for a, b in cuts for c in ("", *"abc") for k in (0, 1)} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}

    near = {t: edits(t) for t in terms if len(t) >= toxicity.MIN_FUZZY}
    for n in range(2, 9):
        for word in {"".join(random.choice(list("abc"), n)) for _ in range(300)}:
            values = [terms[t] for t, words in near.items() if word in words]
            expected = (terms[word], False) if word in terms else (max(values), True) if values else None
            assert matcher.look_up(word.encode()) == expected, word


def test_swapped_letters_and_misspelt_inflected_forms():
    # Made-up counts: the stem stands in clearly more documents than each of its words.
    terms = toxicity.without_overlap({"idio*": (90, 0.9), "idiot": (40, 0.9), "idiotic": (30, 0.9), "idiots": (30, 0.9), "idioti*": (30, 0.9)})
    assert set(terms) == {"idio*", "idiot", "idiotic", "idiots"}
    matcher = toxicity.Matcher(toxicity.Lexicon(terms))
    for word in ("idoit", "iidot", "diiot", "diot", "idoitic", "idotic", "ixiots"):
        assert matcher.hits(word.encode()) == [(0.9, "misspelt")], word
    assert matcher.hits(b"tdioi iodti ditoi") == []


def test_toxicity_on_held_out_rows(spark):
    # Made-up documents: the insults stand for any words that only toxic texts hold.
    random = np.random.default_rng(2)
    words = [f"{a}{b}" for a in ("ri", "sto", "clou", "pa", "win", "gar") for b in ("ver", "ne", "d", "per", "dow", "den")]
    rows = [(i, " ".join(random.choice(words, 12)) + (" you blarg" if i % 4 == 0 else " so there"), int(i % 4 == 0))
            for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] > 0.7) == bool(t) for i, _, t in rows) and scores[999] == 0
    assert toxicity.score_toxicity(docs, toxicity.train(docs, labels.where("toxic = 0"))).agg(F.max("score")).first()[0] == 0
