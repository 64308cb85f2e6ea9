"""Near-duplicate documents by the overlap of their word shingles, screened with odd sketches.

A document's set of shingles gives 252 MinHash samples. They serve twice. In bands of six they name buckets, and
documents that share a bucket, or are joined by a chain of shared buckets, form a cluster. Folded into a bitmap, one
parity bit for each hashed sample, they form an odd sketch: the number of bits in which two sketches differ tells how
many samples do, precisely so for similar sets. Inside a cluster, pairs whose sketches differ too much are left out, and
the full sets of the rest are compared.

Two sets at the least similarity share no bucket once in 400 million pairs, and have sketches beyond the limit about as
rarely; every link reported is confirmed. Documents with equal sets are one point. Large clusters are cut into tiles,
each pair of tiles being a unit of work, which reports a spanning forest of its links and never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_slices, utf8
from tillroll.llm.components import connected_components
from tillroll.llm.lookups import attach, pick
from tillroll.session import reliable_checkpoint

BANDS, BAND_ROWS = 42, 6
SKETCH_BITS = 512
SURE = 6.0  # standard deviations
TILE_SHINGLES = 1 << 20
BLOCK = 4096


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes, A-Z lower-cased; all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    shingles = {b" ".join(words)} if len(words) <= shingle_words else set(
        map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(shingles)))


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, ...]:
    random = np.random.default_rng(85)
    n = BANDS * BAND_ROWS
    return (random.integers(0, 2 ** 32, n, np.uint32) | np.uint32(1), random.integers(0, 2 ** 32, n, np.uint32),
            random.integers(0, 2 ** 64, n, np.uint64) | np.uint64(1), random.integers(0, 2 ** 64, n, np.uint64))


def samples(hashes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The buckets and the odd sketch of a set that isn't empty."""
    scale, shift, spread, names = _permutations()
    folded = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)[:, None]
    least = np.full(len(scale), 2 ** 32 - 1, np.uint32)
    for at in range(0, len(folded), BLOCK):
        np.minimum(least, ((folded[at:at + BLOCK] ^ shift) * scale).min(axis=0), out=least)
    named = (least + names) * spread
    named ^= named >> np.uint64(29)
    buckets = (named * spread).reshape(BANDS, BAND_ROWS).sum(axis=1, dtype=np.uint64)
    odd = np.bincount((named * names >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return buckets.view(np.int64), np.packbits(odd.astype(np.uint8)).tobytes()


def most_bits(similarity: float) -> float:
    """The number of bits in which the sketches of two sets of at least ``similarity`` practically never differ."""
    n, k = SKETCH_BITS, BANDS * BAND_ROWS
    apart = 2 * k * (1 - similarity)  # samples that only one of the sets has
    still = math.exp(-2 * apart / n)
    variance = 4 * k * similarity * (1 - similarity) * still ** 2 + n / 4 * (1 - still ** 2 * (1 + 4 * apart / n))
    return n / 2 * (1 - still) + SURE * math.sqrt(variance)


def link_sets(ids: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among some sets: pairs whose overlap is at least ``percent`` of their union."""
    sizes, limit = np.fromiter(map(len, sets), np.int64, len(sets)), most_bits(percent / 100)
    begin, all_hashes = np.append(0, np.cumsum(sizes)), np.concatenate(sets)
    root, forest = np.arange(len(sets)), []

    def near(i: int) -> np.ndarray:
        fits = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        fits &= np.bitwise_count(sketches ^ sketches[i]).sum(axis=1, dtype=np.int64) <= limit
        fits[i] = False
        return fits

    # Sets with many others near them come first: the source of a group of copies links the group at once.
    crowd = np.fromiter((np.count_nonzero(near(i)) for i in range(len(sets))), np.int64, len(sets))
    for i in np.argsort(-crowd, kind="stable")[:np.count_nonzero(crowd)]:
        others = np.flatnonzero(near(i) & (root != root[i]))
        if not len(others):
            continue
        own = sets[i]
        hashes = np.concatenate([all_hashes[begin[j]:begin[j + 1]] for j in others])
        found = own[np.minimum(np.searchsorted(own, hashes), len(own) - 1)] == hashes
        common = np.add.reduceat(found, np.append(0, np.cumsum(sizes[others])[:-1]), dtype=np.int64)
        linked = others[100 * common >= percent * (sizes[others] + len(own) - common)]
        if len(linked):
            forest += [(int(ids[i]), int(ids[j])) for j in linked]
            root[np.isin(root, np.append(root[linked], root[i]))] = root[i]
    return forest


def _clusters(points: DataFrame) -> DataFrame:
    """(node, component): ids joined by chains of shared buckets; ``points`` has (id, buckets)."""
    def shared(parts) -> Iterator:
        """Links within a slice, and one id for each of its buckets, so that common buckets stay short."""
        for ids, buckets in parts:
            first, links = {}, set()
            for i, names in zip(ids, buckets):
                links.update((first.setdefault(name, i), i) for name in names)
            links = [(a, b) for a, b in links if a != b]
            yield ([*first, *[None] * len(links)], [*first.values(), *(a for a, _ in links)],
                   [*first.values(), *(b for _, b in links)])

    found = reliable_checkpoint(map_slices(points, shared, {"bucket": "long", "a": "long", "b": "long"}, rows=8192))
    least = found.where("bucket is not null").groupBy("bucket").agg(
        F.min("a").alias("a"), F.collect_set("b").alias("others")).where(F.size("others") > 1)
    return connected_components(found.where("bucket is null").select("a", "b")
                                .union(least.select("a", F.explode("others").alias("b"))))


def _links(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): confirmed links within each cluster; ``members`` has (cluster, id, n, sketch, hashes)."""
    members = reliable_checkpoint(members)
    sizes = (members.groupBy("cluster").agg(F.sum("n").alias("n")).where(F.col("n") > TILE_SHINGLES)
             .select("cluster", F.ceil(F.col("n") / TILE_SHINGLES).cast("int").alias("parts")))
    tiled = (attach(members, reliable_checkpoint(sizes), "cluster", "id").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("id", "n"), "parts").cast("int")))
    # A tile pair (i, j), i <= j, gets the members of both. Each tile thus goes to as many pairs as there are tiles.
    pairs = (tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .groupBy("cluster", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
             .agg(F.collect_list(F.struct("id", "sketch", "hashes")).alias("m"))
             .select("m.id", "m.sketch", "m.hashes"))

    def work(parts) -> Iterator:
        for rows in parts:
            forest = []
            for ids, sketches, hashes in zip(*rows):
                if len(ids) > 1:
                    forest += link_sets(np.array(ids), np.frombuffer(b"".join(sketches), np.uint64).reshape(len(ids), -1),
                                        [np.frombuffer(h, np.uint64) for h in hashes], percent)
            yield [a for a, _ in forest], [b for _, b in forest]

    return map_slices(pairs, work, {"a": "long", "b": "long"}, rows=16)


def overlap_groups(docs: DataFrame, percent: int = 85, shingle_words: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents link if the shingles they share are at least ``percent`` of all that either has; component_id is the
    smallest id reachable, a document's own included. Texts without words, or null, have no shingles and link with
    nothing. Rows with one id count as one document with several texts. Rows without an id get the component of
    a document with the same shingles, or null if there is none; they link no others. Other columns aren't read. An
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))

    def describe(parts) -> Iterator:
        for ids, bodies in parts:
            sets = [shingle_hashes(t, shingle_words) for t in bodies]
            found = [samples(s) if len(s) else (None, None) for s in sets]
            yield (ids, list(map(len, sets)), [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                   *zip(*found))

    seen = reliable_checkpoint(map_slices(texts, describe, {
        "id": "long", "n": "long", "same": "binary", "buckets": "array<long>", "sketch": "binary"}))
    points = reliable_checkpoint(
        seen.where("same is not null and id is not null").groupBy("same")
        .agg(F.min("id").alias("id"), F.count("*").alias("rows"), F.first("buckets").alias("buckets")))
    clusters = reliable_checkpoint(_clusters(points.select("id", "buckets"))
                                   .select(F.col("node").alias("id"), F.col("component").alias("cluster")))

    def full_sets(parts) -> Iterator:
        for ids, bodies, groups in parts:
            sets = [shingle_hashes(t, shingle_words) for t in bodies]
            rows = [(g, i, len(s), samples(s)[1], s.tobytes()) for g, i, s in zip(groups, ids, sets) if len(s)]
            yield list(zip(*rows)) if rows else [[]] * 5

    members = map_slices(pick(texts, clusters, "id", "text").select("id", "text", "cluster"),
                         full_sets, {"cluster": "long", "id": "long", "n": "long", "sketch": "binary", "hashes": "binary"})
    linked = connected_components(_links(members, percent))
    groups = reliable_checkpoint(
        points.join(linked.withColumnRenamed("node", "id"), "id", "left")
        .where("rows > 1 or component is not null").select("same", F.coalesce("component", "id").alias("component")))
    return (attach(seen.select("id", "n", "same"), groups, "same", "id")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
