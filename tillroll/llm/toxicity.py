"""Toxicity scores from a learned lexicon, matched with spelling errors and read in context.

Terms are words, and stems open to any ending, that stand in toxic documents
far more often than chance allows. They form a trie. A word that isn't in it is
searched with a Levenshtein automaton run along the trie, which finds terms one
edit away, a swap of neighbouring letters included, without listing misspellings. A window of words around each hit
tells quotation and report from abuse; how much each kind of hit counts is
learned too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_slices, utf8
from tillroll.llm.license_scan import WORD_BYTES, words_of
from tillroll.session import reliable_checkpoint

TRAINING_ROWS = 20_000
MAX_TERMS = 20_000
MIN_STEM = 4
MIN_FUZZY = 5
WINDOW = 8
CACHE = 300_000
KINDS = ("plain", "quoted", "misspelt", "misspelt quoted")
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
QUOTES = re.compile("[\"“”«»]")
REPORTING = frozenset("said says say called calls wrote writes quoted quote reported claims claimed term word phrase "
                      "slur insult tweeted comment".split())
ADDRESS = frozenset("you your youre u".split())


class Trie:
    """Terms with a value each. A term ending in ``*`` accepts every longer word."""

    def __init__(self, terms: dict[str, float]):
        self.root: dict = {}
        for term, value in terms.items():
            node = self.root
            for c in term.rstrip("*"):
                node = node.setdefault(c, {})
            node["*" if term.endswith("*") else ""] = value

    def exact(self, word: str) -> float:
        """The highest value among the terms that match; 0 if none does."""
        node, best = self.root, 0.0
        for i, c in enumerate(word):
            node = node.get(c)
            if node is None:
                return best
            if i + 1 < len(word):
                best = max(best, node.get("*", 0.0))
        return max(best, node.get("", 0.0))

    def misspelt(self, word: str, edits: int = 1) -> float:
        """The highest value of a whole term within ``edits`` insertions, deletions, substitutions or swaps of neighbours.

        The automaton's state is the set of (letters of ``word`` read, edits
        made) that fit the path down the trie; a branch ends when none is left.
        Half-way through a swap, the letters read end in a half.
        """
        def close(state: set) -> frozenset:
            return frozenset(state | {(i + k, e + k) for i, e in state for k in range(1, edits - e + 1) if i % 1 == 0 and i + k <= len(word)})

        best, stack = 0.0, [(self.root, close({(0, 0)}))]
        while stack:
            node, state = stack.pop()
            if "" in node and any(i == len(word) for i, _ in state):
                best = max(best, node[""])
            for c, child in node.items():
                if len(c) == 1 and c != "*":
                    whole = [(i, e) for i, e in state if i % 1 == 0]
                    after = {(i + 1, e) for i, e in whole if i < len(word) and word[i] == c}
                    after |= {p for i, e in whole if e < edits for p in ((i + 1, e + 1), (i, e + 1)) if p[0] <= len(word)}
                    after |= {(i + 0.5, e + 1) for i, e in whole if e < edits and i + 1 < len(word) and word[i + 1] == c}
                    after |= {(int(i) + 2, e) for i, e in state if i % 1 and word[int(i)] == c}
                    if after:
                        stack.append((child, close(after)))
        return best


def quotation(before: str, after: str) -> float:
    """How much a hit's surroundings speak for quotation: over 0.5 means quoted."""
    words = [w.decode() for w in words_of(before.encode())][-WINDOW:]
    following = [w.decode() for w in words_of(after.encode())][:WINDOW]
    in_quotes = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after) is not None
    score = 0.6 * in_quotes + 0.4 * (not REPORTING.isdisjoint(words)) + 0.2 * (not REPORTING.isdisjoint(following))
    return score - 0.3 * (not ADDRESS.isdisjoint(words[-3:] + following[:2]))


@dataclass
class Lexicon:
    """Learned terms with the share of toxic documents among those that hold them, and what each kind of hit is worth."""
    terms: dict[str, float]
    worth: dict[str, float] = field(default_factory=lambda: dict.fromkeys(KINDS, 1.0))


class Matcher:
    """Matches words against a lexicon and remembers the outcome for the words it met, up to a bound."""

    def __init__(self, lexicon: Lexicon):
        self.trie, self.worth = Trie(lexicon.terms), lexicon.worth
        whole = {t: v for t, v in lexicon.terms.items() if not t.endswith("*") and len(t) >= MIN_FUZZY}
        self.misspellable = Trie(whole)
        # One edit leaves a term's first or second half whole and changes its length by one at most.
        sizes = [(t, n) for t in whole for n in (len(t) - 1, len(t), len(t) + 1)]
        self.heads, self.tails = {(t[:len(t) // 2], n) for t, n in sizes}, {(t[len(t) // 2:], n) for t, n in sizes}
        # A swap across the middle changes both halves.
        self.heads |= {(t[:len(t) // 2 - 1] + t[len(t) // 2], len(t)) for t in whole}
        self.sizes: dict[int, set[int]] = {}
        for t, n in sizes:
            self.sizes.setdefault(n, set()).add(len(t))
        self.known: dict[bytes, tuple[float, bool] | None] = {}

    def look_up(self, word: bytes) -> tuple[float, bool] | None:
        """(value, misspelt) of a word, or nothing."""
        text = word.decode(errors="replace")
        if value := self.trie.exact(text):
            return value, False
        n = len(text)
        if any((text[:size // 2], n) in self.heads or (text[n - (size - size // 2):], n) in self.tails
               for size in self.sizes.get(n, ())):
            if value := self.misspellable.misspelt(text):
                return value, True
        return None

    def hits(self, text: bytes) -> list[tuple[float, str]]:
        """(value, kind) of every place where a term stands."""
        words = set(text.translate(WORD_BYTES).split())
        if len(self.known) > CACHE:
            self.known.clear()
        for w in words:
            if w not in self.known:
                self.known[w] = self.look_up(w)
        found = {w: hit for w in words if (hit := self.known[w])}
        out = []
        for m in WORD.finditer(text.lower()) if found else ():
            if hit := found.get(m[0]):
                around = 12 * WINDOW
                quoted = quotation(text[max(0, m.start() - around):m.start()].decode(errors="ignore").lower(),
                                   text[m.end():m.end() + around].decode(errors="ignore").lower()) > 0.5
                out.append((hit[0], KINDS[2 * hit[1] + quoted]))
        return out

    def score(self, text: bytes) -> float:
        """The chance that at least one hit is abuse; places with the same value and kind count once."""
        return 1 - math.prod(1 - value * self.worth[kind] for value, kind in set(self.hits(text)))


def terms_of(text: bytes) -> set[str]:
    words = {w.decode(errors="replace") for w in words_of(text)}
    return words | {w[:k] + "*" for w in words for k in range(MIN_STEM, min(len(w), 16))}


def _likeness(text: bytes) -> int:
    """One min-hash of the text's four-word shingles: near copies mostly share it."""
    w = text.lower().split()
    return min((xxhash.xxh64_intdigest(b" ".join(s)) >> 1 for s in zip(w, w[1:], w[2:], w[3:])),
               default=xxhash.xxh64_intdigest(text) >> 1)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Learn terms and kinds from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Of near copies with one label, one is learned from. Without toxic
    documents the lexicon is empty and every text scores 0.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("key"), (F.col(label_col) > 0).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("key"), "toxic").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("key"), utf8(text_col).alias("body")).join(F.broadcast(chosen), "key")

    def mark(parts) -> Iterator:
        for toxic, bodies in parts:
            yield toxic, bodies, [_likeness(b) for b in bodies]

    rows = reliable_checkpoint(map_slices(texts.select("toxic", "body"), mark, {"toxic": "int", "body": "binary", "like": "long"})
                               .dropDuplicates(["toxic", "like"]).select("toxic", "body"))
    n = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not n.get(1) or not n.get(0):
        return Lexicon({})

    def count(parts) -> Iterator:
        for toxic, bodies in parts:
            seen = Counter(), Counter()
            for t, b in zip(toxic, bodies):
                seen[t].update(terms_of(b))
            terms = list(seen[0].keys() | seen[1].keys())
            yield terms, [seen[1][t] for t in terms], [seen[0][t] for t in terms]

    counts = reliable_checkpoint(map_slices(rows, count, {"term": "string", "t": "long", "c": "long"}, rows=1024)
                                 .groupBy("term").agg(F.sum("t").alias("t"), F.sum("c").alias("c")))
    base = n[1] / (n[0] + n[1])
    share = F.col("t") / (F.col("t") + F.col("c"))
    # Log of the odds against seeing so many toxic documents by chance, which must outweigh the number of terms tried.
    surprise = F.col("t") * F.log(share / base) + F.when(F.col("c") > 0, F.col("c") * F.log((1 - share) / (1 - base))).otherwise(0)
    terms = (counts.where((F.col("t") > 2) & (share > 0.5) & (surprise > math.log(max(2, counts.count())) + 4))
             .orderBy(surprise.desc(), "term").limit(MAX_TERMS)
             .select("term", "t", ((F.col("t") + 0.5 * base) / (F.col("t") + F.col("c") + 0.5)).alias("p")).collect())
    lexicon = Lexicon(without_overlap({r.term: (r.t, r.p) for r in terms}))

    def kinds(parts) -> Iterator:
        matcher = Matcher(lexicon)
        for toxic, bodies in parts:
            found = [(t, kind) for t, b in zip(toxic, bodies) for kind in {k for _, k in matcher.hits(b)}]
            yield [k for _, k in found], [t for t, _ in found]

    seen = map_slices(rows, kinds, {"kind": "string", "toxic": "int"}).groupBy("kind").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("t")).collect()
    measured = {r.kind: (r.t, r.n) for r in seen}
    return Lexicon(lexicon.terms, worth_of_kinds(measured))


def without_overlap(terms: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Term to share, from term to (documents, share), without terms that add nothing.

    A stem must stand in clearly more documents than each longer term, or it
    only repeats a word; longer stems that a remaining stem covers aren't
    needed. Whole words stay, since only they are matched with errors.
    """
    longest: dict[str, int] = {}
    for term, (n, _) in terms.items():
        word = term.rstrip("*")
        for k in range(MIN_STEM, len(word)):
            longest[word[:k] + "*"] = max(n, longest.get(word[:k] + "*", 0))
    stems = {t for t, (n, _) in terms.items() if t.endswith("*") and n > 1.2 * longest.get(t, 0)}
    return {t: p for t, (_, p) in terms.items()
            if not t.endswith("*") or t in stems and not any(
                t[:k] + "*" in stems and terms[t[:k] + "*"][1] >= p - 0.02 for k in range(MIN_STEM, len(t.rstrip("*"))))}


def worth_of_kinds(measured: dict[str, tuple[int, int]]) -> dict[str, float]:
    """The toxic share of documents with each kind of hit; few documents leave it near a cautious guess."""
    guess = dict(zip(KINDS, (1.0, 0.4, 0.8, 0.3)))
    return {k: (measured.get(k, (0, 0))[0] + 5 * guess[k]) / (measured.get(k, (0, 0))[1] + 5) for k in KINDS}


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every whole text, from 0 to 1. Null, empty and harmless texts score 0.

    Repeated rows score alike, and other columns aren't read.
    """
    def work(parts) -> Iterator:
        matcher = Matcher(lexicon)
        for ids, texts in parts:
            yield ids, [matcher.score(t) for t in texts]

    return map_slices(docs.select(F.col(id_col).cast("long"), utf8(text_col)), work, {"doc_id": "long", "score": "double"})
