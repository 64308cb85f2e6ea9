"""Benchmark passages inside training documents, found with DataFrame functions alone.

A passage that is at least 80% an item's shares a five-word shingle with it, so
only places around shared shingles are looked at. There the document is cut
into windows of the item's own length, and the share of the item's shingles
that the window has, each counted as often as it occurs, decides. SimHash
fingerprints tell how far a found window's words are from the item's; they
exclude nothing, since partly changed passages can differ in many bits.

Benchmark items are taken in portions of bounded size, each broadcast; the
documents are scanned once per portion and never shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import fresh
from tillroll.session import reliable_checkpoint

SHINGLE_WORDS = 5
PORTION_SHINGLES = 500_000


def words_of(text: str) -> Column:
    """Lower-case runs of letters and digits; an empty array for null and blank texts."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _per_shingle(words: str, make) -> Column:
    """An array of ``make(five words)`` over all places of an array column; empty if it is shorter than a shingle."""
    places = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1)))
    return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda i: make(F.slice(words, i, SHINGLE_WORDS)))


def fingerprint(words: str) -> Column:
    """64-bit SimHash of an array of words; a bit is one if it is set in more than half of their hashes."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (print, bit) -> print |
        if(2 * aggregate(transform({words}, w -> shiftrightunsigned(xxhash64(w), bit) & 1L), 0L, (n, b) -> n + b)
           > size({words}), shiftleft(1L, bit), 0L))""")


def _overlap(window: str, item: str) -> Column:
    """Share of the item's shingles, with repeats, that the window has as often."""
    return F.expr(f"""aggregate(array_intersect({window}, {item}), 0L, (n, s) -> n +
        least(size(filter({window}, x -> x = s)), size(filter({item}, x -> x = s)))) / size({item})""")


def find_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, start, n_words, distance, similarity): the best window for each document and item.

    start counts words from 0; distance is in bits; similarity is at least
    ``least``. Case, punctuation and line breaks don't matter. Items of fewer
    than five words, or null, match nothing; documents without an id are
    reported under null. Repeated rows are reported once. Other columns aren't
    read; an empty table on either side gives an empty result.
    """
    items = reliable_checkpoint(
        benchmark.select(F.col(item_col).alias("item_id"), words_of(item_text_col).alias("item_words")).distinct()
        .where(F.size("item_words") >= SHINGLE_WORDS)
        .select(F.monotonically_increasing_id().alias("item"), "item_id", F.size("item_words").alias("n_words"), fingerprint("item_words").alias("item_print"),
                _per_shingle("item_words", lambda s: F.array_join(s, " ")).alias("item_shingles"),
                _per_shingle("item_words", F.xxhash64).alias("hashes")))
    shingles = items.agg(F.sum(F.size("hashes")).alias("n")).first().n or 0
    portions = max(1, math.ceil(shingles / PORTION_SHINGLES))
    texts = docs.select(F.col(id_col).alias("doc_id"), words_of(text_col).alias("words"))
    places = texts.select("doc_id", "words", F.posexplode(_per_shingle("words", F.xxhash64)).alias("place", "hash"))

    # Windows are few bytes but much work, so they are spread by number, not by size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def portion(k: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_shingles"), F.lit(portions)) == k)
        known = part.select("item", "n_words", F.posexplode("hashes").alias("offset", "hash"))
        begin = F.greatest(F.col("place") - F.col("offset"), F.lit(0))
        windows = (places.join(F.broadcast(known), "hash")
                   .select("doc_id", "item", begin.alias("start"), F.slice("words", begin + 1, F.col("n_words")).alias("window"))
                   .distinct().repartition(tasks, "doc_id", "item", "start"))
        # Hashes give an upper bound of the overlap; only windows that can reach the least share are compared by words.
        most = F.size(F.array_intersect("window_hashes", "hashes")) + F.size("hashes") - F.size(F.array_distinct("hashes"))
        near = (windows.withColumn("window_hashes", _per_shingle("window", F.xxhash64)).join(F.broadcast(part), "item")
                .where(most / F.size("hashes") >= least)
                .withColumn("shingles", _per_shingle("window", lambda s: F.array_join(s, " ")))
                .withColumn("similarity", _overlap("shingles", "item_shingles")).where(F.col("similarity") >= least))
        return near.select("doc_id", "item_id", "start", "n_words", "similarity",
                           F.bit_count(fingerprint("window").bitwiseXOR(F.col("item_print"))).alias("distance"))

    found = reduce(DataFrame.union, [portion(k) for k in range(portions)])
    best = F.struct("similarity", -F.col("distance"), -F.col("start"), "n_words", "distance", "start")
    return (found.groupBy("doc_id", "item_id").agg(F.max(best).alias("best"))
            .select("doc_id", "item_id", "best.start", "best.n_words", "best.distance", "best.similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged; rows without an id stay."""
    key = fresh(docs, "leaking_id")
    leaking = find_passages(docs, benchmark, id_col=id_col, **options).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(leaking, docs[id_col] == leaking[key], "left_anti")
