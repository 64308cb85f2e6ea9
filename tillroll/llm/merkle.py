"""A dataset manifest as a tree of hashes, with a proof for every row.

Rows are leaves, hashed column by column. The leaves of each group form a
binary tree in the order of their ids, and the groups' roots form another one,
whose root stands for the whole dataset. A row's proof lists the siblings
on its way up; whoever holds the row, its proof and the root can check
the row without the rest.

Proofs are built by pointer jumping. Each node first holds the sibling on the
way to its parent. Joining the nodes with themselves doubles the distance
that a node's siblings cover, so that leaves reach their root after as many
joins as the logarithm of the tree's height. Only heights that a later join
still asks for are kept, which leaves fewer than a third of the nodes
after the first doubling and a fifteenth after the second.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_slices
from tillroll.llm.lookups import BROADCAST_ROWS, attach
from tillroll.operators.ordering import global_row_number
from tillroll.session import reliable_checkpoint

SUBTREE_LEVELS = 8
ALONE, LEFT, RIGHT = 0, 1, 2  # where a node's sibling stands
STEP = 33  # bytes of a sibling in a proof: where it stands, and its digest


def leaf_hash(columns: Sequence[str], changes: Mapping[str, Column] | None = None) -> Column:
    """SHA-256 in hex of a row: ``-`` for each null, else the value's length in UTF-8 bytes, ``:`` and the value.

    ``changes`` replaces the values of some columns.
    """
    values = [(changes or {}).get(c, F.col(c)).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _hash(*digests: bytes) -> bytes:
    return sha256(b"".join(d.hex().encode() for d in digests)).digest()


def subtree(digests: list[bytes], levels: int) -> Iterator[tuple[int, int, bytes, bytes | None]]:
    """(level, place, digest, step) of all nodes over some leaves; the highest one has no step."""
    for level in range(levels):
        for i, digest in enumerate(digests):
            j = i ^ 1
            step = bytes([ALONE]) + bytes(STEP - 1) if j >= len(digests) else bytes([RIGHT if j > i else LEFT]) + digests[j]
            yield level, i, digest, step
        digests = [_hash(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
    for i, digest in enumerate(digests):
        yield levels, i, digest, None


def _nodes(leaves: DataFrame, top: int) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots as (tree, height, place, path), path being one step; and the roots as (tree, root).

    ``leaves`` has (tree, levels, place, digest); ``top`` is the most levels of any tree.
    """
    level, steps, roots, row = 0, [], [], "tree string, height int, place long, path binary"
    while True:
        def hash_subtrees(parts, base=level) -> Iterator:
            for rows in parts:
                out = []
                for tree, levels, block, digests in zip(*rows):
                    for up, i, digest, step in subtree(digests, min(SUBTREE_LEVELS, levels - base)):
                        out.append((tree, levels, base + up, (block << (SUBTREE_LEVELS - up)) + i, digest, step))
                yield list(zip(*out)) if out else [[]] * 6

        blocks = (leaves.groupBy("tree", "levels", F.shiftright("place", SUBTREE_LEVELS).alias("block"))
                  .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("d"))
                  .select("tree", "levels", "block", F.col("d.digest").alias("digests")))
        found = reliable_checkpoint(map_slices(blocks, hash_subtrees, {
            "tree": "string", "levels": "int", "height": "int", "place": "long", "digest": "binary", "path": "binary"}))
        steps.append(found.where("path is not null").select("tree", "height", "place", "path"))
        roots.append(found.where("path is null and height = levels").select("tree", F.col("digest").alias("root")))
        level += SUBTREE_LEVELS
        if level >= top:
            break
        leaves = found.where("path is null and height < levels").select("tree", "levels", "place", "digest")
    nodes, tops = steps[0], roots[0]
    for more, others in zip(steps[1:], roots[1:]):
        nodes, tops = nodes.union(more), tops.union(others)
    return nodes, tops


def _climb(rows: DataFrame, nodes: DataFrame, height: int, few: bool) -> DataFrame:
    """``rows`` (tree, place, path, ...), whose paths end at ``height``, with the steps that the nodes there hold."""
    ahead = nodes.where(F.col("height") == height).select("tree", F.col("place").alias("_up"), F.col("path").alias("_more"))
    rows = rows.withColumn("_up", F.shiftright("place", height))
    return (rows.join(F.broadcast(ahead) if few else ahead, ["tree", "_up"], "left")
            .withColumn("path", F.concat("path", F.coalesce("_more", F.lit(b"")))).drop("_up", "_more"))


def _prove(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` (tree, digest, ...) with ``path``, the steps from each to its tree's root; and (tree, root)."""
    numbered = reliable_checkpoint(global_row_number(rows, ["tree", *order], "_row"))
    trees = reliable_checkpoint(numbered.groupBy("tree").agg(F.min("_row").alias("_start"), F.count("*").alias("_leaves"))
                                .withColumn("levels", F.when(F.col("_leaves") > 1, F.length(F.bin(F.col("_leaves") - 1)))
                                            .otherwise(0)))
    size = trees.agg(F.max("levels").alias("top"), F.count("*").alias("trees"), F.sum("_leaves").alias("leaves")).first()
    top = size.top or 0
    leaves = (attach(numbered, trees, "tree", "_row").withColumn("place", F.col("_row") - F.col("_start"))
              .drop("_row", "_start", "_leaves"))
    nodes, roots = _nodes(leaves.select("tree", "levels", "place", "digest"), top)

    def few(height: int) -> bool:
        """Whether the nodes at a height can be broadcast. If not, none of them has many leaves below it."""
        return size.trees + ((size.leaves or 0) >> height) <= BROADCAST_ROWS

    leaves = leaves.drop("levels").withColumn("path", F.lit(b""))
    if top:
        leaves = _climb(leaves, nodes, 0, few(0))
    distance = 1
    while distance < top:
        leaves = _climb(leaves, nodes, distance, few(distance))
        if 2 * distance < top:
            # Each node takes over the steps of the node where its own end.
            kept = nodes.where((F.col("height") > 0) & (F.col("height") % (2 * distance) == 0))
            ahead = nodes.select("tree", (F.col("height") - distance).alias("height"), F.col("place").alias("_up"),
                                 F.col("path").alias("_more"))
            nodes = reliable_checkpoint(
                kept.withColumn("_up", F.shiftright("place", distance)).join(ahead, ["tree", "height", "_up"], "left")
                .select("tree", "height", "place", F.concat("path", F.coalesce("_more", F.lit(b""))).alias("path")))
        distance *= 2
    return leaves.drop("place"), roots


def prove(leaves: DataFrame, group_col: str, id_col: str, leaf_col: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` (hex) and ``proof``, the siblings from each leaf up to the root.

    Leaves with one group value (null is one too and comes first) form a tree in the order of their ids, null first;
    leaves that share an id are ordered by their hash. Two nodes are hashed into one, a last one without a partner alone.
    A group of one leaf is its own subroot. An empty table gives an empty result. The names tree, digest, path, place,
    levels and those that begin with an underscore are taken.
    """
    group = F.col(group_col).cast("string")
    rows = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), group), F.lit(""))).withColumn("digest", F.unhex(leaf_col))
    rows, subroots = _prove(rows, [id_col, leaf_col])
    tops, root = _prove(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("_group"), F.col("root").alias("digest")),
                        ["_group"])
    tops = reliable_checkpoint(tops.join(F.broadcast(root), "tree").select(
        F.col("_group").alias("tree"), F.lower(F.hex("digest")).alias("subroot"), F.lower(F.hex("root")).alias("root"),
        F.col("path").alias("_top")))
    return (attach(rows, tops, "tree", id_col).withColumn("proof", F.concat("path", "_top"))
            .drop("tree", "digest", "path", "_top"))


def siblings(proof: bytes) -> list[tuple[int, bytes]]:
    """(where it stands, digest) of each sibling in a proof; the digest is empty where there is none."""
    return [(proof[i], proof[i + 1:i + STEP] if proof[i] else b"") for i in range(0, len(proof), STEP)]


def fold(leaf: str, proof: bytes) -> str:
    """The root that a leaf and its proof lead to."""
    digest = bytes.fromhex(leaf)
    for side, other in siblings(proof):
        digest = _hash(digest) if side == ALONE else _hash(other, digest) if side == LEFT else _hash(digest, other)
    return digest.hex()


def check_proofs(rows: DataFrame, id_col: str, leaf_col: str, proof_col: str = "proof",
                 keep: Mapping[str, str] | None = None) -> DataFrame:
    """(id, the columns of ``keep``, folded_root, proof_sha256): where each leaf and proof lead, and the proof's own hash.

    ``keep`` maps further columns to their types.
    """
    keep = dict(keep or {})

    def work(parts) -> Iterator:
        for ids, leaves, proofs, *others in parts:
            yield [ids, *others, [fold(leaf, proof) for leaf, proof in zip(leaves, proofs)],
                   [_hash(*(digest for _, digest in siblings(proof))).hex() for proof in proofs]]

    return map_slices(rows.select(F.col(id_col).cast("long"), leaf_col, proof_col, *keep), work,
                      {id_col: "long", **keep, "folded_root": "string", "proof_sha256": "string"})
