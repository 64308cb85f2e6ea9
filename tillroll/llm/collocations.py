"""Phrases whose words stand together more often than chance, counted exactly over a whole corpus.

Texts are parsed into chunks. A chunk begins wherever the hash of two neighbouring words says so, thus at the same
places in every copy of a passage, and runs on for four words into the next one. The distinct chunks form a dictionary
with the number of times that each occurs in the parse. Phrases are then counted in the dictionary alone, each
weighted by its chunk's number; one that lies where two chunks overlap counts for the chunk in which it begins.

Only phrases made of frequent parts can be frequent. Words are counted first, then the hashes of pairs of frequent
words, then those of triples of frequent pairs; each count leaves a bitmap of fixed size that the next one consults. A
bitmap may let rare phrases through, never hold back a frequent one, and what passes is counted by its own words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow import cut, utf8
from tillroll.llm.lookups import attach, bitmap_of, in_bitmap
from tillroll.session import reliable_checkpoint

LONGEST = 5
CHUNK_WORDS = 64
MARK, SPACE = b"\xff", b" "
BREAK = "\n"  # stands between pieces
# A-Z in lower case, a tab as a space, and a mark for . , ; : ! ? and line breaks.
NORMAL = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\n\v\f\r", bytes(range(97, 123)) + SPACE + MARK * 10)
MIX, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * STEP
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of some texts, one after the other, as numbers into the distinct words and as hashes."""

    def __init__(self, texts: pa.Array):
        lists = pc.split_pattern(texts, " ")
        self.sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        self.number, self.distinct = coded.indices.to_numpy(), coded.dictionary
        self.hash = np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct.to_pylist()), np.uint64,
                                len(self.distinct))[self.number]
        self.length = pc.binary_length(self.distinct).to_numpy()[self.number].astype(np.int64)
        self.begin = np.append(0, np.cumsum(self.sizes))


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int, str]]:
    """(text, own words, chunk) for each chunk of the parse; words beyond the chunk's own also begin the next one."""
    normal = [SPACE.join(t.translate(NORMAL).replace(MARK, b" \xff ").split()).replace(MARK, b"\n") for t in texts]
    full = [i for i, t in enumerate(normal) if t]
    if not full:
        return
    words = Words(pa.array([normal[i].decode() for i in full]))
    triggers = _mix(words.hash[:-1] * MIX + words.hash[1:]) % np.uint64(CHUNK_WORDS) == 0
    cuts = np.union1d(np.flatnonzero(triggers) + 1, words.begin)
    # Where each word's bytes begin in its text.
    place = np.append(0, np.cumsum(words.length + 1))
    which = np.searchsorted(words.begin, cuts[:-1], side="right") - 1
    text_end = words.begin[which + 1]
    own = cuts[1:] - cuts[:-1]
    ends = np.minimum(cuts[1:] + LONGEST - 1, text_end)
    offset = place[words.begin[which]]
    for i, n, lo, hi in zip(which.tolist(), own.tolist(), (place[cuts[:-1]] - offset).tolist(), (place[ends] - offset - 1).tolist()):
        yield full[i], n, normal[full[i]][lo:hi].decode()


def _dictionary(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """(lang, own, chunk, n): the distinct chunks and how often each occurs."""
    def parse(batches) -> Iterator[pa.RecordBatch]:
        for part in cut(batches, rows=2048):
            langs, texts = (c.to_pylist() for c in part.columns)
            found = Counter((langs[i], own, chunk) for i, own, chunk in chunks(texts))
            lang, own, chunk = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(own, pa.int32()), pa.array(chunk, pa.string()),
                                              pa.array(found.values(), pa.int64())], names=["lang", "own", "chunk", "n"])

    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    return (docs.select(lang, utf8(text_col)).mapInArrow(parse, "lang string, own int, chunk string, n long")
            .groupBy("lang", "own", "chunk").agg(F.sum("n").alias("n")))


class Places:
    """The words of some chunks with what is needed to count the phrases that begin at each."""

    def __init__(self, part: pa.RecordBatch):
        langs, own, texts, times = part.columns
        self.words = words = Words(texts)
        chunk = np.repeat(np.arange(len(texts)), words.sizes)
        coded = langs.dictionary_encode()
        self.lang, self.langs = coded.indices.to_numpy()[chunk].astype(np.int64), coded.dictionary
        self.times = times.to_numpy()[chunk]
        at = np.arange(len(chunk))
        mark = pc.equal(words.distinct, BREAK).to_numpy(zero_copy_only=False)[words.number]
        breaks = np.union1d(np.flatnonzero(mark), words.begin[1:])
        self.room = np.where(mark, 0, breaks[np.searchsorted(breaks, at, side="right")] - at) if len(at) else at
        self.begins = at - words.begin[chunk] < own.to_numpy()[chunk]
        names = np.fromiter((xxhash.xxh3_64_intdigest(x) for x in self.langs.to_pylist()), np.uint64, len(self.langs))
        self.hashes = {1: _mix(words.hash + names[self.lang])}

    def hash(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each place on; without meaning where there are fewer."""
        if size not in self.hashes:
            self.hashes[size] = _mix(self.hash(size - 1) * MIX + np.append(self.words.hash[size - 1:], np.zeros(size - 1, np.uint64)))
        return self.hashes[size]

    def frequent(self, size: int, part: int, bitmap: np.ndarray) -> np.ndarray:
        """Places of phrases of ``size`` words all of whose phrases of ``part`` words are in the bitmap."""
        at = np.flatnonzero(self.begins & (self.room >= size))
        for k in range(size - part + 1):
            at = at[in_bitmap(self.hash(part)[at + k], bitmap)]
        return at

    def count(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A place of each distinct phrase of ``size`` words that begins at ``at``, and how often the phrase occurs."""
        key = self.lang[at]
        for k in range(size):
            # Numbers are dealt anew after each word, so that keys stay short and equal for equal words only.
            _, first, key = np.unique(key * len(self.words.distinct) + self.words.number[at + k], return_index=True, return_inverse=True)
        total = np.zeros(len(first), np.int64)
        np.add.at(total, key, self.times[at])
        return at[first], total


def _count_words(dictionary: DataFrame) -> DataFrame:
    """(lang, phrase, hash, n) for each word."""
    def work(batches) -> Iterator[pa.RecordBatch]:
        for part in cut(batches, rows=1 << 14):
            places = Places(part)
            at, n = places.count(np.flatnonzero(places.begins & (places.room > 0)), 1)
            yield pa.RecordBatch.from_arrays(
                [places.langs.take(pa.array(places.lang[at])), places.words.distinct.take(pa.array(places.words.number[at])),
                 pa.array(places.hash(1)[at].view(np.int64)), pa.array(n)], names=["lang", "phrase", "hash", "n"])

    return (dictionary.mapInArrow(work, "lang string, phrase string, hash long, n long")
            .groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n")))


def _count_hashes(dictionary: DataFrame, size: int, shorter) -> DataFrame:
    """(hash, n) for phrases of ``size`` words whose shorter parts are all in the broadcast bitmap ``shorter``."""
    def work(batches) -> Iterator[pa.RecordBatch]:
        for part in cut(batches, rows=1 << 14):
            places = Places(part)
            at = places.frequent(size, size - 1, shorter.value)
            hashes, place = np.unique(places.hash(size)[at], return_inverse=True)
            total = np.zeros(len(hashes), np.int64)
            np.add.at(total, place, places.times[at])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(total)], names=["hash", "n"])

    return dictionary.mapInArrow(work, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _count_phrases(dictionary: DataFrame, pairs, triples) -> DataFrame:
    """(lang, phrase, n) for phrases of two words or more whose parts are all in the broadcast bitmaps."""
    def work(batches) -> Iterator[pa.RecordBatch]:
        for part in cut(batches, rows=1 << 14):
            places = Places(part)
            for size in range(2, LONGEST + 1):
                at, n = places.count(places.frequent(size, min(size, 3), (pairs if size == 2 else triples).value), size)
                columns = [places.words.distinct.take(pa.array(places.words.number[at + k])) for k in range(size)]
                yield pa.RecordBatch.from_arrays([places.langs.take(pa.array(places.lang[at])), pc.binary_join_element_wise(*columns, " "),
                                                  pa.array(n)], names=["lang", "phrase", "n"])

    return (dictionary.mapInArrow(work, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) for all phrases of one to five words that occur ``least`` times; (lang, total) words of all kinds."""
    dictionary = reliable_checkpoint(_dictionary(docs, lang_col, text_col))
    words = reliable_checkpoint(_count_words(dictionary))
    enough = F.col("n") >= least
    pairs = bitmap_of(_count_hashes(dictionary, 2, bitmap_of(words.where(enough))).where(enough))
    triples = bitmap_of(_count_hashes(dictionary, 3, pairs).where(enough))
    longer = _count_phrases(dictionary, pairs, triples).where(enough)
    return (reliable_checkpoint(words.where(enough).select("lang", "phrase", "n").union(longer)),
            reliable_checkpoint(words.groupBy("lang").agg(F.sum("n").alias("total"))))


def score(a: str, n: str, l: str, r: str) -> Column:
    """floor(1000 * a * n / (l * r)), exact for counts of any size."""
    exact = "decimal(38,0)"
    return F.expr(f"(cast(1000 * cast({a} as {exact}) as {exact}) * {n}) div (cast({l} as {exact}) * {r})")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, absorb_percent: int = 100, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of two to five words that hold together best in each language.

    Words are split at white space and lower-cased (A-Z); phrases don't run over punctuation or line breaks. a is how
    often a phrase occurs, n the number of words in its language. Cut in two, its parts occur l and r times, and
    score = floor(1000 * a * n / (l * r)) tells by how much a exceeds chance, in thousandths; the weakest cut counts.
    Phrases are left out if they occur in a longer one at least ``absorb_percent`` percent of the time. The best ``top`` are returned, ties
    by a and then by phrase. A null language is ``und``; null and empty texts have no words. Repeated rows count
    each time. Other columns aren't read. An empty table gives an empty result.
    """
    phrases, totals = frequent_phrases(docs, least, lang_col, text_col)
    words = F.split("phrase", " ")
    several = phrases.withColumn("words", words).where(F.size("words") > 1)

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    longer = (several.where(F.size("words") > 2)
              .select("lang", F.explode(F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1))).alias("phrase"),
                      F.col("n").alias("within")).groupBy("lang", "phrase").agg(F.max("within").alias("within")))
    kept = (several.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("within") < absorb_percent * F.col("n"), F.lit(True))))
    cuts = (attach(reliable_checkpoint(kept), totals, "lang", "phrase")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n"), "k", part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.size("words")).alias("right")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score("a", "n", "l", "r").alias("score"), "k", "l", "r")).alias("weakest"))
    order = [F.desc("weakest.score"), F.desc("a"), "phrase"]
    # First the best of each slice, then the best of those, so that no task ranks a whole language.
    slice_of = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(slice_of)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))
