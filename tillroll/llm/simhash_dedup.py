"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Documents with the same fingerprint are one point. Points are cut into tiles
of one population count each; only tiles whose counts differ by no more than
the radius can hold a link, since each differing bit changes the count by one.
Inside a pair of tiles the same bound on the counts of the four 16-bit
quarters skips most of the work, and numpy's exclusive-or and bit counts
compare the rest. A tile pair emits a spanning forest of its links, never all
pairs of a group. No link within the radius is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import fresh, map_slices, utf8
from tillroll.llm.components import connected_components
from tillroll.session import reliable_checkpoint

SEED = 42
TILE = 32_768
BLOCK = 1 << 21


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, A-Z lower-cased, repeats counted.

    A bit is one if it is set in more than half of the shingles' XXH64 values.
    Fewer words than a shingle: the whole sequence; no words: zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(octets), 4096):
        ones += np.unpackbits(octets[at:at + 4096], axis=1).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, print) for every row; null and blank texts have print zero."""
    def work(parts) -> Iterator:
        for ids, texts in parts:
            yield ids, [fingerprint(t, shingle_words) for t in texts]

    return map_slices(docs.select(F.col(id_col).cast("long"), utf8(text_col)), work, {"id": "long", "print": "long"})


def _quarters(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the points by their quarters' bit counts; the distinct counts and where each begins."""
    counts = np.bitwise_count(points.view(np.uint16).reshape(-1, 4)).astype(np.int64)
    key = counts @ np.array([17 ** 3, 17 ** 2, 17, 1])
    order = np.argsort(key, kind="stable")
    _, starts = np.unique(key[order], return_index=True)
    return order, counts[order[starts]], np.append(starts, len(points))


def link_forest(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links within ``radius`` between two tiles of unsigned fingerprints.

    Nodes are positions: those of ``right`` come after those of ``left``.
    """
    order_l, cells_l, at_l = _quarters(left)
    order_r, cells_r, at_r = _quarters(right)
    a, b = left[order_l], right[order_r]
    root = np.arange(len(a) + len(b))
    for i, cell in enumerate(cells_l):
        x = a[at_l[i]:at_l[i + 1]]
        for j in np.flatnonzero(np.abs(cells_r - cell).sum(axis=1) <= radius):
            y = b[at_r[j]:at_r[j + 1]]
            step = max(1, BLOCK // len(y))
            for at in range(0, len(x), step):
                near = np.bitwise_count(x[at:at + step, None] ^ y) <= radius
                if near.any():
                    u, v = np.nonzero(near)
                    _unite(root, u + at_l[i] + at, v + len(a) + at_r[j])
    original = np.concatenate([order_l, order_r + len(a)])
    children = np.flatnonzero(root != np.arange(len(root)))
    return list(zip(original[children].tolist(), original[root[children]].tolist()))


def _unite(root: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Join the sets of each pair; ``root`` names every node's set before and after."""
    while True:
        ru, rv = root[u], root[v]
        apart = ru != rv
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(ru, rv)[apart], np.minimum(ru, rv)[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def links(points: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """(a, b): ids whose fingerprints connect within ``radius``, as spanning forests.

    ``points`` has one row (id, print) for each distinct fingerprint.
    """
    points = points.withColumn("ones", F.bit_count("print").cast("int"))
    parts = [0] * (65 + radius)
    for row in points.groupBy("ones").count().collect():  # at most 65 rows
        parts[row.ones] = math.ceil(row["count"] / tile)
    n_parts = F.array(*map(F.lit, parts))
    tiles = reliable_checkpoint(
        points.withColumn("part", F.pmod(F.xxhash64("print"), n_parts[F.col("ones")]).cast("int"))
        .groupBy("ones", "part").agg(F.collect_list(F.struct("id", "print")).alias("p"))
        .select("ones", "part", F.col("p.id").alias("ids"), F.col("p.print").alias("prints")))
    left = (tiles.select(F.col("ones").alias("from_ones"), F.col("part").alias("from_part"),
                         F.col("ids").alias("ids_l"), F.col("prints").alias("prints_l"),
                         F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"))
            .withColumn("part", F.explode(F.when(n_parts[F.col("ones")] > 0,
                                                 F.sequence(F.lit(0), n_parts[F.col("ones")] - 1))))
            .where("ones > from_ones or part >= from_part"))
    pairs = left.join(tiles, ["ones", "part"]).select("ids_l", "prints_l", "ids", "prints")

    def work(parts) -> Iterator:
        for rows in parts:
            for ids_l, prints_l, ids_r, prints_r in zip(*rows):
                ids = ids_l + ids_r
                found = link_forest(np.array(prints_l, np.int64).view(np.uint64),
                                    np.array(prints_r, np.int64).view(np.uint64), radius)
                yield [ids[i] for i, _ in found], [ids[j] for _, j in found]

    return map_slices(pairs, work, {"a": "long", "b": "long"}, rows=1)


def simhash_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``.

    Documents link if their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest id reachable, a document's own included.
    Empty texts share fingerprint zero and link like any other. Rows without
    an id keep a null id and take their fingerprint's component. Other columns
    aren't read. An empty table gives an empty result.
    """
    prints = reliable_checkpoint(fingerprints(docs, shingle_words, id_col, text_col))
    points = reliable_checkpoint(prints.groupBy("print").agg(F.min("id").alias("id")))
    found = connected_components(links(points.where("id is not null"), radius))
    named = (points.join(found.withColumnRenamed("node", "id"), "id", "left")
             .select("print", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "print").select(F.col("id").alias("doc_id"), "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id. Rows without an id stay."""
    key = fresh(docs, "dropped_id")
    others = (simhash_groups(docs, shingle_words, radius, id_col, text_col)
              .where("doc_id <> component_id").select(F.col("doc_id").alias(key)))
    return docs.join(others, docs[id_col] == others[key], "left_anti")
