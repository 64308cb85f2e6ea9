"""Exact search for the highest inner products, with a table of distances to pivots.

With squared lengths, an inner product follows from a distance, and for any
pivot the distance of two vectors is at least the difference of their distances
to it. Many pivots give each pair a largest such bound, hence a highest
possible score. A query looks at candidates from the highest possible score
down, and stops once the next can't enter its best k.

Queries and candidates are packed into blocks of a fixed number of vectors, and
each block of queries meets each block of candidates in some task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_slices
from tillroll.session import reliable_checkpoint

PIVOTS = 32
BLOCK = 4096
STEP = 512


def scaled_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with floor(scale * x) for every component x; rows without an id or with a null or non-finite x go."""
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(usable)
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")))


def _pack(vectors: DataFrame, pivots: np.ndarray, size: int, total: int) -> DataFrame:
    """Blocks of about ``size`` vectors: ids, components and distances to the pivots as bytes."""
    blocks = max(1, math.ceil(total / size))
    width = pivots.shape[1]

    def pack(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        matrix = np.zeros((len(ids), width))
        for i, v in enumerate(group.column("vector").to_pylist()):
            matrix[i, :len(v)] = v
        order = np.argsort(ids, kind="stable")
        matrix = matrix[order]
        return pa.table({"block": group.column("block")[:1], "ids": [ids[order].tobytes()],
                         "vectors": [matrix.tobytes()], "distances": [_distances(matrix, pivots).tobytes()]})

    return (vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block")
            .applyInArrow(pack, "block int, ids binary, vectors binary, distances binary"))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0.0))


def best_in_block(query: tuple[np.ndarray, ...], block: tuple[np.ndarray, ...], k: int) -> Iterator[tuple]:
    """(query id, candidate id, score) of each query's ``k`` best candidates in one block, ties to the smaller id."""
    ids_q, vectors_q, distances_q = query
    ids, vectors, distances = block
    lengths_q, lengths = (vectors_q ** 2).sum(axis=1), (vectors ** 2).sum(axis=1)
    for i, key in enumerate(ids_q):
        apart = np.zeros(len(ids))
        for d, to_pivot in zip(distances_q[i], distances.T):
            np.maximum(apart, np.abs(to_pivot - d), out=apart)
        # Half a unit covers rounding: scores are whole numbers.
        highest = (lengths_q[i] + lengths - apart ** 2 * (1 - 1e-9)) / 2 + 0.5
        highest[ids == key] = -np.inf
        order = np.argsort(-highest)
        found_ids, found = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), STEP):
            if len(found) == k and found[-1] > highest[order[at]]:
                break
            part = order[at:at + STEP]
            part = part[ids[part] != key]
            found_ids = np.append(found_ids, ids[part])
            found = np.append(found, vectors[part] @ vectors_q[i])
            top = np.lexsort((found_ids, -found))[:k]
            found_ids, found = found_ids[top], found[top]
        yield from ((int(key), int(c), int(s)) for c, s in zip(found_ids, found))


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products of each query with other rows.

    ``queries`` says which rows of ``vectors`` are queries; every row with
    another id is a candidate. Components become floor(scale * x); vectors that
    are null or hold a null or non-finite component take no part. Shorter
    vectors count as ending in zeros. Ties go to the smaller id; fewer
    candidates give fewer rows, and an empty table none. Scores are exact up to
    2**53. Repeated ids should not occur; each such row is a candidate.
    """
    rows = reliable_checkpoint(scaled_vectors(vectors, scale, id_col, vector_col))
    asked = scaled_vectors(vectors.where(queries), scale, id_col, vector_col)
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(1, size.width or 0)
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = np.zeros((max(1, len(chosen)), width))
    for i, row in enumerate(chosen):
        pivots[i, :len(row.vector)] = row.vector
    n_queries = asked.count()
    blocks = max(1, math.ceil(size.n / BLOCK))
    left = (_pack(asked, pivots, BLOCK // 8, n_queries).select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "distances")],
                                                              F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    pairs = left.join(_pack(rows, pivots, BLOCK, size.n), "block").drop("block")

    def arrays(ids: bytes, matrix: bytes, distances: bytes) -> tuple[np.ndarray, ...]:
        n = len(ids) // 8
        return np.frombuffer(ids, np.int64), np.frombuffer(matrix).reshape(n, -1), np.frombuffer(distances).reshape(n, -1)

    def work(parts) -> Iterator:
        for columns in parts:
            for row in zip(*columns):
                found = list(best_in_block(arrays(*row[:3]), arrays(*row[3:]), k))
                yield list(zip(*found)) if found else [[], [], []]

    best = map_slices(pairs, work, {"query_id": "long", "vec_id": "long", "score": "long"}, rows=1)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
