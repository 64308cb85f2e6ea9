"""Customer clustering on min-max scaled RFM features.

K-Means runs Lloyd's iterations of all starts, and of all values of k in a
sweep, side by side: each iteration is one pass over the points, which stay in
memory as arrays, and brings back only sums per centre. The start with the
lowest cost wins. Quality figures follow exactly from a labelling:

* inertia: squared distances to each group's mean, from a k-row means table;
* silhouette: mean Euclidean distances from each scored point to every group, for several
  labellings at once. Points are cut into blocks, stored as arrays. The exact figure scores every
  point. Its blocks hold neighbours: near blocks are measured point by point, a pair of blocks at a
  time; for distances between blocks far apart a few places stand in for a block's points, weighted
  so that sums of distances stay the same to about nine digits. Every pair counts, yet the
  work grows little faster than the points. The sampled figure scores a fixed number of hash-chosen
  points, each against every single point.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import round_ratio
from tillroll.session import reliable_checkpoint

# Functions of this module run inside Python workers; ship them by value so that
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("x_recency", "x_frequency", "x_monetary")
SOURCE_COLUMNS = ("recency_days", "frequency", "monetary_value")
# Most points in a block of the silhouette; a task holds two blocks and the distances between small parts of them.
SILHOUETTE_BLOCK = 65_536
# A block of neighbours holds about 20 times the cube root of all points: near and far blocks then cost about the same.
CELL_POINTS = 20
# Points that decide where blocks of neighbours are cut; all points are then put into them.
CUT_POINTS = 200_000
# Places stand in for a block's points from this many diagonals of the block on, with this relative error.
FAR, ERROR = 1.5, 1e-10
# Points handled at once, so that their distances stay in the processor's cache.
PART = 2048
# Default size of the sampled silhouette estimate.
SILHOUETTE_SAMPLE = 10_000


def scale_features(scores: DataFrame) -> DataFrame:
    """Min-max scale R, F and M to [0, 1] over all customers; recency is flipped.

    A constant column scales to 0. The extremes come from one aggregate.
    """
    ext = scores.agg(*[F.min(F.col(c).cast("double")).alias(f"_min_{c}") for c in SOURCE_COLUMNS],
                     *[F.max(F.col(c).cast("double")).alias(f"_max_{c}") for c in SOURCE_COLUMNS])
    joined = scores.crossJoin(F.broadcast(ext))

    def scaled(c):
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        return F.when(hi > lo, (F.col(c).cast("double") - lo) / (hi - lo)).otherwise(F.lit(0.0))
    return joined.select("customer_id", (F.lit(1.0) - scaled("recency_days")).alias("x_recency"),
                         scaled("frequency").alias("x_frequency"), scaled("monetary_value").alias("x_monetary"))


def _arrays(df: DataFrame) -> DataFrame:
    """The numeric columns of each partition as the bytes of one array with a row for each point."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b.to_numpy(dtype=float) for b in batches]
        if parts:
            yield pd.DataFrame({"points": [np.concatenate(parts).tobytes()]})
    return df.mapInPandas(pack, "points binary")


def _parts(points: np.ndarray) -> Iterator[np.ndarray]:
    return (points[i:i + PART] for i in range(0, len(points), PART))


def _squared(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of points to centres of any shape (..., 3)."""
    flat = centres.reshape(-1, x.shape[1])
    found = (x * x).sum(axis=1)[:, None] + (flat * flat).sum(axis=1) - 2.0 * (x @ flat.T)
    return np.maximum(found, 0.0, out=found).reshape(len(x), *centres.shape[:-1])


def _uniform(ids: np.ndarray, seed: int) -> np.ndarray:
    """A number in (0, 1) for each id hash, the same wherever its row lies."""
    x = ids.view(np.uint64) ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2 ** 53 + 2.0 ** -54


def _seeds(blocks: RDD, k: int, seed: int, starts: int) -> np.ndarray:
    """First centres (starts, k, 3) by greedy k-means++: of a few points drawn by squared distance, the most useful."""
    tries = 2 + int(np.log(k))
    chosen = np.empty((starts, 0, len(FEATURES)))
    for step in range(k):
        def draw(block, chosen=chosen, step=step):
            """For each start and try, the point that comes first when arrivals have rates of its squared distance."""
            ids, x = block
            gap = np.concatenate([_squared(p, chosen).min(axis=2) for p in _parts(x)]) if step else np.ones((len(x), starts))
            first = []
            for i in range(starts):
                for t in range(tries):
                    with np.errstate(divide="ignore"):
                        wait = -np.log(_uniform(ids, ((seed + i) * k + step) * tries + t)) / gap[:, i]
                    at = wait.argmin()
                    first.append((wait[at], *x[at]))
            return np.array(first).reshape(starts, tries, -1)

        drawn = np.stack(blocks.map(draw).collect())
        best = drawn[..., 0].argmin(axis=0)
        found = np.take_along_axis(drawn, best[None, :, :, None], axis=0)[0, ..., 1:]

        def cost(block, chosen=chosen, found=found, step=step):
            """What the squared distances add up to with each of the drawn points."""
            total = np.zeros(found.shape[:2])
            for x in _parts(block[1]):
                gap = _squared(x, found)
                total += (np.minimum(gap, _squared(x, chosen).min(axis=2)[..., None]) if step else gap).sum(axis=0)
            return total

        useful = sum(blocks.map(cost).collect()).argmin(axis=1)
        chosen = np.concatenate([chosen, found[np.arange(starts), useful][:, None]], axis=1)
    return chosen


def _member_sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per start and centre: members, sums of their coordinates and of their squared distances."""
    starts, k, width = centres.shape
    total = np.zeros((starts * k, width + 2))
    for part in _parts(x):
        gap = _squared(part, centres)
        nearest = gap.argmin(axis=2)
        place = (nearest + np.arange(starts) * k).ravel()
        lowest = np.take_along_axis(gap, nearest[..., None], axis=2).ravel()
        values = [None, *(np.repeat(part[:, c], starts) for c in range(width)), lowest]
        total += np.stack([np.bincount(place, v, starts * k) for v in values], axis=1)
    return total.reshape(starts, k, -1)


def fit_kmeans(features: DataFrame, ks: Sequence[int] = (4,), seed: int = 42, restarts: int = 10,
               max_iter: int = 300) -> dict[int, np.ndarray]:
    """For each k, the centres of the best of ``restarts`` K-Means fits by cost.

    Lloyd's iterations run until no centre moves, so every point ends in the
    cluster with the nearest centre and centres are member means. All fits
    share each pass over the points; those that have ended take no further part.
    """
    if features.isEmpty():
        return {k: np.zeros((k, len(FEATURES))) for k in ks}
    tasks = features.sparkSession.sparkContext.defaultParallelism
    rows = features.select(*FEATURES, *[F.xxhash64("customer_id").bitwiseAND(F.lit(2 ** 32 - 1)).alias("_low"),
                                        F.shiftrightunsigned(F.xxhash64("customer_id"), 32).alias("_high")])

    def unpack(row):
        values = np.frombuffer(row.points).reshape(-1, len(FEATURES) + 2)
        ids = values[:, -2].astype(np.uint64) | (values[:, -1].astype(np.uint64) << np.uint64(32))
        return ids, np.ascontiguousarray(values[:, :len(FEATURES)])
    blocks = _arrays(rows.coalesce(tasks)).rdd.map(unpack).persist()
    seeds = _seeds(blocks, max(ks), seed, restarts)
    centres = {k: seeds[:, :k].copy() for k in ks}
    costs = {k: np.full(restarts, np.inf) for k in ks}
    moving = {k: np.arange(restarts) for k in ks}
    for _ in range(max_iter):
        now = {k: centres[k][i] for k, i in moving.items() if len(i)}
        if not now:
            break
        # One small table per task, added up in the order of the tasks: equal members give equal sums.
        found = blocks.map(lambda block, now=now: {k: _member_sums(block[1], c) for k, c in now.items()}).collect()
        for k, old in now.items():
            total = sum(f[k] for f in found)
            members = total[..., :1]
            new = np.where(members > 0, total[..., 1:-1] / np.maximum(members, 1), old)
            costs[k][moving[k]] = total[..., -1].sum(axis=1)
            centres[k][moving[k]] = new
            moving[k] = moving[k][(new != old).any(axis=(1, 2))]
    blocks.unpersist()
    return {k: centres[k][costs[k].argmin()] for k in ks}


def nearest_centre(centres: np.ndarray) -> Column:
    """Number of the centre nearest to a row's features, the lowest of equally near ones."""
    gaps = F.array(*[sum((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(FEATURES, c)) for c in centres])
    return (F.array_position(gaps, F.array_min(gaps)) - 1).cast("int")


def assign_clusters(features: DataFrame, scores: DataFrame, k: int = 4, seed: int = 42,
                    restarts: int = 10, max_iter: int = 300, centres: np.ndarray | None = None) -> DataFrame:
    """``customer_id, cluster`` with clusters renumbered by descending mean spend of their members.

    ``centres`` reuses an already fitted K-Means (for example the sweep's
    fit for the same k) instead of fitting again.
    """
    if centres is None:
        features = reliable_checkpoint(features)
        centres = fit_kmeans(features, [k], seed, restarts, max_iter)[k]
    raw = features.select("customer_id", nearest_centre(centres).alias("_raw"))
    spend = raw.join(scores.select("customer_id", "monetary_value"), "customer_id")
    order = spend.groupBy("_raw").agg(F.avg(F.col("monetary_value").cast("double")).alias("_m"))
    # At most k rows: renumber by descending mean spend, ties by the fit's own number.
    renumber = order.select("_raw", (F.row_number().over(Window.orderBy(F.col("_m").desc(), "_raw")) - 1)
                            .cast("int").alias("cluster"))
    return raw.join(F.broadcast(renumber), "_raw").select("customer_id", "cluster")


def inertia_by_group(points: DataFrame, label: str) -> DataFrame:
    """Per group: members and sum of squared distances to the group's mean point."""
    means = points.groupBy(label).agg(*[F.avg(c).alias(f"_mean_{c}") for c in FEATURES])
    sq = sum((F.col(c) - F.col(f"_mean_{c}")) ** 2 for c in FEATURES)
    return (points.join(F.broadcast(means), label)
            .groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("customers"), F.sum(sq).alias("within_ss")))


def total_inertia(points: DataFrame, label: str) -> float:
    row = inertia_by_group(points, label).agg(F.sum("within_ss").alias("s")).first()
    return float(row.s) if row.s is not None else 0.0


def _members(points: np.ndarray, groups: Sequence[int]) -> np.ndarray:
    """For each point a row with its number of customers at its group of each labelling; ``groups`` are their numbers of groups."""
    member = np.zeros((len(points), sum(groups)))
    for i, first in enumerate(np.cumsum([0, *groups[:-1]])):
        member[np.arange(len(points)), first + points[:, len(FEATURES) + i].astype(int)] = points[:, -1]
    return member


def _gaps(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """The distances between two sets of points, in parts that stay in the processor's cache."""
    x, y = x - y.mean(axis=0), y - y.mean(axis=0)
    # A squared distance as one product: (-2x, x.x, 1) . (y, 1, y.y).
    left = np.column_stack([-2.0 * x, (x * x).sum(axis=1), np.ones(len(x))])
    right = np.ascontiguousarray(np.column_stack([y, np.ones(len(y)), (y * y).sum(axis=1)]).T)
    high = min(len(x), 512)
    wide = 2 ** 17 // high
    for i in (slice(at, at + high) for at in range(0, len(x), high)):
        for j in (slice(at, at + wide) for at in range(0, len(y), wide)):
            gap = left[i] @ right[:, j]
            yield i, j, np.sqrt(np.maximum(gap, 0.0, out=gap), out=gap)


def _distance_sums(x: np.ndarray, y: np.ndarray, groups: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of distances from the points of two blocks to every group of the other block, each distance worked out once.

    Points hold three features, one group number per labelling and the customers that share them.
    """
    in_x, in_y = _members(x, groups), _members(y, groups)
    from_x, from_y = np.zeros_like(in_x), np.zeros_like(in_y)
    for i, j, gap in _gaps(x[:, :len(FEATURES)], y[:, :len(FEATURES)]):
        from_x[i] += gap @ in_y[j]
        from_y[j] += gap.T @ in_x[i]
    return from_x, from_y


def _cuts(points: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Halve the longest side of the points' box until no box holds more than ``most``: side, place and first half of each cut."""
    side, place, half, boxes = [], [], [], [points]
    for i, x in enumerate(boxes):
        low, high = x.min(axis=0), x.max(axis=0)
        longest = (high - low).argmax()
        whole = len(x) <= most or low[longest] == high[longest]
        middle = (low[longest] + high[longest]) / 2
        side.append(longest)
        place.append(np.inf if whole else middle if middle < high[longest] else low[longest])
        half.append(i if whole else len(boxes))
        if not whole:
            above = x[:, longest] > place[-1]
            boxes += [x[~above], x[above]]
        boxes[i] = None
    return np.array(side), np.array(place), np.array(half)


def _cell(x: np.ndarray, cuts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The number of the box that each point lies in after all cuts."""
    side, place, half = cuts
    at, before = np.zeros(len(x), int), None
    while before is None or (at != before).any():
        before = at
        at = half[at] + (x[np.arange(len(x)), side[at]] > place[at])
    return at


def _stand_ins(x: np.ndarray) -> tuple[np.ndarray, np.ndarray | None, float]:
    """Places that stand in for a block's points, each point's shares in them, and the distance from which they do.

    Distances from afar are smooth, so their values at the points follow from those at a grid of Chebyshev nodes. A
    block with fewer points than nodes stands for itself, at any distance.
    """
    low, high = x.min(axis=0), x.max(axis=0)
    middle, half, reach = (low + high) / 2, (high - low) / 2, FAR * float(np.linalg.norm(high - low))
    counts = [int(np.ceil(-np.log(ERROR) / np.arcsinh(reach / h))) if h > 0 else 1 for h in half]
    if np.prod(counts) >= len(x):
        return x, None, 0.0
    share, axes = np.ones((len(x), 1)), []
    for c, n in enumerate(counts):
        order, angle = np.arange(n), (np.arange(n) + 0.5) * np.pi / n
        at = np.clip((x[:, c] - middle[c]) / (half[c] or 1.0), -1.0, 1.0)
        part = np.cos(np.outer(np.arccos(at), order)) * np.where(order, 2.0, 1.0) / n @ np.cos(np.outer(order, angle))
        share = (share[:, :, None] * part[:, None]).reshape(len(x), -1)
        axes.append(middle[c] + half[c] * np.cos(angle))
    return np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1).reshape(-1, len(axes)), share, reach


def _neighbour_blocks(points: DataFrame, most: int) -> DataFrame:
    """``block, points``: the rows of numbers in blocks of points that lie close together."""
    points = reliable_checkpoint(points)
    n = points.count()
    chosen = points.where(F.pmod(F.xxhash64(*FEATURES), F.lit(-(-n // CUT_POINTS))) == 0).select(*FEATURES).toPandas().to_numpy(float)
    cuts = _cuts(chosen, min(most, CELL_POINTS * n ** (1 / 3)) * len(chosen) / n)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(block=_cell(b[list(FEATURES)].to_numpy(float), cuts))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": block["block"].iloc[:1], "points": [block.drop(columns="block").to_numpy(float).tobytes()]})
    fields = ", ".join(f"`{c}` double" for c in points.columns)
    return reliable_checkpoint(points.mapInPandas(place, f"{fields}, block int").groupBy("block")
                               .applyInPandas(pack, "block int, points binary"))


def _far_and_near(blocks: DataFrame, groups: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """Sums of distances from each block's points to all blocks far from it, and the pairs of blocks that are near."""
    spark, width = blocks.sparkSession, len(FEATURES) + len(groups) + 1

    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            points = np.frombuffer(row.points).reshape(-1, width)
            x = points[:, :len(FEATURES)]
            places, share, reach = _stand_ins(x)
            members = _members(points, groups)
            yield pd.DataFrame({"block": [row.block], "box": [np.array([*x.min(axis=0), *x.max(axis=0), reach]).tobytes()],
                                "places": [places.tobytes()], "members": [(members if share is None else share.T @ members).tobytes()]})

    # A few thousand blocks, each with a small table.
    rows = blocks.mapInPandas(summary, "block int, box binary, places binary, members binary").collect()
    places = [np.frombuffer(r.places).reshape(-1, len(FEATURES)) for r in rows]
    known = spark.sparkContext.broadcast((
        np.array([r.block for r in rows]), np.stack([np.frombuffer(r.box) for r in rows]), np.repeat(np.arange(len(rows)), [len(p) for p in places]),
        np.concatenate(places), np.concatenate([np.frombuffer(r.members).reshape(-1, sum(groups)) for r in rows])))

    def is_far(block: int) -> np.ndarray:
        numbers, boxes = known.value[:2]
        low, high, reach = boxes[:, :3], boxes[:, 3:6], boxes[:, 6]
        at = np.flatnonzero(numbers == block)[0]
        gap = np.maximum(np.maximum(low - high[at], low[at] - high), 0.0)
        return np.sqrt((gap * gap).sum(axis=1)) >= np.maximum(reach, reach[at])

    def far(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, _, owner, others, members = known.value
        for row in (r for b in batches for r in b.itertuples()):
            points = np.frombuffer(row.points).reshape(-1, width)
            own, share, _ = _stand_ins(points[:, :len(FEATURES)])
            used = is_far(row.block)[owner]
            sums, weights = np.zeros((len(own), sum(groups))), members[used]
            if len(weights):
                for i, j, gap in _gaps(own, others[used]):
                    sums[i] += gap @ weights[j]
            yield _found(row.block, points, sums if share is None else share @ sums)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (n for b in batches for n in b["block"]):
            others = known.value[0][~is_far(block)]
            yield pd.DataFrame({"block": block, "other": others[others >= block]})

    tasks = 4 * spark.sparkContext.defaultParallelism
    pairs = (blocks.select("block").mapInPandas(near, "block int, other int").join(blocks, "block")
             .join(blocks.select(F.col("block").alias("other"), F.col("points").alias("others")), "other").repartition(tasks))
    return blocks.repartition(tasks).mapInPandas(far, FOUND), pairs


FOUND = "block int, part int, found binary"


def _found(block: int, points: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
    """A block's groups, customers and sums of distances, in parts."""
    found = np.column_stack([points[:, len(FEATURES):], sums])
    return pd.DataFrame({"block": block, "part": range(-(-len(found) // PART)), "found": [f.tobytes() for f in _parts(found)]})


def _scores(found: np.ndarray, sizes: Sequence[Sequence[int]]) -> list[float]:
    """Sum of the customers' silhouettes for each labelling, from their groups, numbers and sums of distances."""
    result, start, customers = [], len(sizes) + 1, found[:, len(sizes)]
    for i, size in enumerate(map(np.asarray, sizes)):
        rows, own, sums = np.arange(len(found)), found[:, i].astype(int), found[:, start:start + len(size)].copy()
        start += len(size)
        a = sums[rows, own] / np.maximum(size[own] - 1, 1)
        sums[rows, own] = np.inf
        b = (sums / size).min(axis=1)
        most = np.maximum(a, b)
        result.append(float(np.where((size[own] > 1) & (most > 0), (b - a) / np.where(most > 0, most, 1.0), 0.0) @ customers))
    return result


def silhouettes(points: DataFrame, labels: Sequence[str], sample: int | None = None,
                block: int = SILHOUETTE_BLOCK) -> tuple[list[float | None], int]:
    """Mean Euclidean silhouette of each labelling of the same points, and the number of points scored.

    ``sample=None`` scores every point, equal ones together.
    Otherwise the ``sample`` points with the smallest hash of their id are
    scored, each exactly against all points: a repeatable choice independent
    of the values. Null with fewer than two groups. Distances are worked out once for all labellings.
    """
    pts = reliable_checkpoint(points.select("customer_id", *FEATURES, *labels))
    # A few rows: the groups of each labelling and their sizes.
    groups = [[(r[0], r[1]) for r in pts.groupBy(label).count().orderBy(label).collect()] for label in labels]
    n = sum(size for _, size in groups[0])
    used = [i for i, g in enumerate(groups) if len(g) > 1]
    if not used:
        return [None] * len(labels), n
    sizes = [[size for _, size in groups[i]] for i in used]
    counts = [len(s) for s in sizes]
    numbers = [(F.array_position(F.array(*[F.lit(name) for name, _ in groups[i]]), F.col(labels[i])) - 1).alias(f"_g{i}")
               for i in used]

    def cut(df: DataFrame, size: int) -> DataFrame:
        """Blocks of points, at least some tasks' worth, one to a partition."""
        many = -(-size // min(block, max(PART, size // 8)))
        number = F.pmod(F.xxhash64("customer_id"), F.lit(many)).cast("int")
        return reliable_checkpoint(_arrays(df.repartitionById(many, number).select(*FEATURES, *numbers, F.lit(1.0).alias("_n")))
                                   .withColumn("block", F.spark_partition_id()))

    if sample is None:
        customers = pts.select(*FEATURES, *numbers).groupBy(*FEATURES, *[f"_g{i}" for i in used]).agg(F.count(F.lit(1)).alias("_n"))
        partial, pairs = _far_and_near(_neighbour_blocks(customers, block), counts)
    else:
        scored = cut(pts.orderBy(F.xxhash64("customer_id"), "customer_id").limit(sample), min(n, sample))
        every = cut(pts, n).select(F.col("block").alias("other"), F.col("points").alias("others"))
        partial, pairs = None, scored.crossJoin(every.hint("shuffle_replicate_nl"))
    width = len(FEATURES) + len(used) + 1

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            x, y = (np.frombuffer(v).reshape(-1, width) for v in (row.points, row.others))
            from_x, from_y = _distance_sums(x, y, counts)
            yield _found(row.block, x, from_x)
            if sample is None and row.block != row.other:
                yield _found(row.other, y, from_y)

    def total(partial: pd.DataFrame) -> pd.DataFrame:
        tables = (np.frombuffer(v).reshape(-1, len(used) + 1 + sum(counts)) for v in partial["found"])
        found = next(tables).copy()
        for t in tables:
            found[:, len(used) + 1:] += t[:, len(used) + 1:]
        return pd.DataFrame({"labelling": used, "score": _scores(found, sizes), "points": int(found[:, len(used)].sum())})

    measured = pairs.mapInPandas(measure, FOUND)
    rows = ((measured if partial is None else measured.union(partial)).groupBy("block", "part")
            .applyInPandas(total, "labelling int, score double, points long")
            .groupBy("labelling").agg(F.sum("score").alias("score"), F.sum("points").alias("points")).collect())
    means = {r.labelling: r.score / r.points for r in rows}
    return [means.get(i) for i in range(len(labels))], rows[0].points


def silhouette(points: DataFrame, label: str, sample: int | None = None,
               block: int = SILHOUETTE_BLOCK) -> tuple[float | None, int]:
    """:func:`silhouettes` of one labelling; points without a label are left out."""
    means, n = silhouettes(points.where(F.col(label).isNotNull()), [label], sample, block)
    return means[0], n


def cluster_profiles(assigned: DataFrame, scores: DataFrame) -> DataFrame:
    """Per cluster: mean unscaled recency, frequency and spend (2 places, half to even) and size."""
    j = assigned.join(scores.select("customer_id", *SOURCE_COLUMNS), "customer_id")
    agg = j.groupBy("cluster").agg(F.count(F.lit(1)).cast("long").alias("size"),
                                   F.sum("recency_days").alias("_r"), F.sum("frequency").alias("_f"),
                                   F.sum("monetary_value").alias("_m"))
    return agg.select(
        "cluster",
        round_ratio(F.col("_r"), F.col("size"), 2).cast("double").alias("recency_days"),
        round_ratio(F.col("_f"), F.col("size"), 2).cast("double").alias("frequency"),
        round_ratio(F.col("_m"), F.col("size"), 2, numerator_scale=2).cast("double").alias("monetary_value"),
        "size").orderBy("cluster")


def cluster_segment_crosstab(assigned: DataFrame, scores: DataFrame) -> DataFrame:
    """Customers per (cluster, segment) pair that occurs."""
    return (assigned.join(scores.select("customer_id", "segment"), "customer_id")
            .groupBy("cluster", "segment").agg(F.count(F.lit(1)).cast("long").alias("customers"))
            .orderBy("cluster", "segment"))


def k_sweep(features: DataFrame, ks: Sequence[int] = range(2, 9), seed: int = 42,
            restarts: int = 10, max_iter: int = 300, sample: int | None = None) -> DataFrame:
    """Inertia and silhouette (exact, or of ``sample`` points) of the best K-Means labelling for each k."""
    return k_sweep_centres(features, ks, seed, restarts, max_iter, sample)[0]


def k_sweep_centres(features: DataFrame, ks: Sequence[int] = range(2, 9), seed: int = 42,
                    restarts: int = 10, max_iter: int = 300, sample: int | None = None):
    """The sweep's table and the best centres for each k."""
    features, ks = reliable_checkpoint(features), list(ks)
    centres = fit_kmeans(features, ks, seed, restarts, max_iter)
    labels = [f"cluster_{k}" for k in ks]
    pts = reliable_checkpoint(features.select("*", *[nearest_centre(centres[k]).alias(c) for k, c in zip(ks, labels)]))
    means, _ = silhouettes(pts, labels, sample)
    rows = [(int(k), total_inertia(pts, c), mean) for k, c, mean in zip(ks, labels, means)]
    table = features.sparkSession.createDataFrame(rows, "k int, inertia double, silhouette double").orderBy("k")
    return table, centres
