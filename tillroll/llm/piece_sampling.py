"""Distinct random segmentations of texts into SentencePiece pieces, and their decoding.

All ways to cut a text into pieces form a lattice; a Zipf law over the model's
piece ranks gives each cut a probability. Sampling without replacement perturbs
each path's log probability with Gumbel noise and takes the highest: the search
starts with the whole lattice as one region, whose bound is the noise of its
best path. It takes the region of the highest bound, draws that path, and
splits the rest of the region by the first piece that differs, each part with
a lower bound of its own. Paths thus come out in perturbed order, none twice,
and no other path is ever built.

Noise comes from a hash of the row's key, so a row is always cut alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_slices, utf8

SPACE = "▁"
CODES = 1 << 21  # code points
PLACES = 64
SLOTS = 1 << 20
SLICE_BYTES = 3 << 18


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys * 0x2545F4914F6CDD1D) >> 43) & (SLOTS - 1)


def _hash_table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their values by slot, each in the first free slot from its own on; -1 marks a free slot."""
    known, stored = np.full(SLOTS + len(keys), -1), np.full(SLOTS + len(keys), -1)
    slot = _slot(keys)
    while len(keys):
        free = known[slot] < 0
        _, one = np.unique(np.where(free, slot, -1), return_index=True)
        one = one[free[one]]
        known[slot[one]], stored[slot[one]] = keys[one], values[one]
        left = np.ones(len(keys), bool)
        left[one] = False
        keys, values, slot = keys[left], values[left], slot[left]
        slot = slot + (known[slot] >= 0)
    return known, stored


class Vocabulary:
    """The pieces of a model as a character trie in sorted arrays, with their log probabilities."""

    def __init__(self, model_file: str, sharpness: float = 1.0):
        self.model = _model(model_file)
        n = self.size = self.model.vocab_size()
        pieces = {self.model.id_to_piece(i): i for i in range(n)
                  if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = self.model.unk_id()
        # What each piece stands for; library decoding takes several times as long as joining these.
        self.plain = [b"" if self.model.is_control(i) else self.model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
        self.plain[self.unknown] = self.model.decode([self.unknown]).encode()
        self.has_bytes = self.model.is_byte(self.bytes[0])
        if self.has_bytes:
            for b, i in enumerate(self.bytes):
                self.plain[i] = bytes([b])
        self.leading = len(self.model.normalize("x")) - 1  # spaces put before a text
        # A piece's rank is its place by score; symbols the model always keeps whole come with a score of their own.
        ranks = {p: i for i, p in enumerate(sorted(pieces, key=lambda p: (pieces[p] and -self.model.get_score(pieces[p])) % 1e9))}
        self.log_p = np.full(n, -np.log(n * np.log(n)) * sharpness)
        for p, i in pieces.items():
            self.log_p[i] = -sharpness * np.log((ranks[p] + 2) * np.log(n))
        states, edges, ends = {"": 0}, {}, {}
        for p, i in pieces.items():
            for k in range(1, len(p) + 1):
                state = states.setdefault(p[:k], len(states))
                edges[states[p[:k - 1]] * CODES + ord(p[k - 1])] = state
            ends[state] = i
        keys, ahead = np.array(list(edges), np.int64), np.array(list(edges.values()), np.int64)
        self.slots = _hash_table(keys, ahead)
        self.piece = np.full(len(states), -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.longest = max(map(len, pieces))
        # Characters that no piece covers stand as the vocabulary's size plus their code until they are spelt out.
        self.ascii = np.array([self.bytes[c] if self.has_bytes else n + c for c in range(0x80)])
        self.root = np.full(CODES, -1, np.int32)
        first = keys < CODES
        self.root[keys[first]] = ahead[first]
        # If no piece runs over the start of a word, words are cut independently.
        crossing = any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.unit = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def units(self, text: str) -> list[str]:
        return self.unit.findall(self.model.normalize(text))

    def decode(self, pieces: np.ndarray) -> str:
        """The text of a whole segmentation."""
        return b"".join(map(self.plain.__getitem__, pieces.tolist())).decode(errors="replace")[self.leading:]

    def step(self, state: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The states that follow ``state`` by ``char``; -1 where there is none."""
        known, ahead = self.slots
        key = state * CODES + char
        slot = _slot(key)
        found = known[slot]
        out = np.where(found == key, ahead[slot], -1)
        rest = np.flatnonzero((found != key) & (found >= 0))
        slot = slot[rest]
        while len(rest):
            slot = slot + 1
            found = known[slot]
            hit = found == key[rest]
            out[rest[hit]] = ahead[slot[hit]]
            more = ~hit & (found >= 0)
            rest, slot = rest[more], slot[more]
        return out

    def expand(self, pieces: np.ndarray) -> np.ndarray:
        """Piece ids with characters that no piece covers spelt out in bytes (or as the unknown piece)."""
        rare = np.flatnonzero(pieces >= self.size)
        if not len(rare):
            return pieces
        spelt = [[self.bytes[b] for b in chr(p - self.size).encode()] if self.has_bytes else [self.unknown]
                 for p in pieces[rare].tolist()]
        room = np.ones(len(pieces), np.int64)
        room[rare] = [len(x) for x in spelt]
        out, begin = np.repeat(pieces, room), np.cumsum(room) - room
        for k in range(4):
            longer = [(i, x[k]) for i, x in zip(begin[rare].tolist(), spelt) if len(x) > k]
            if longer:
                at, ids = zip(*longer)
                out[np.array(at) + k] = ids
        return out


class Lattice:
    """Every cut of a list of units. Nodes are character positions; a node's edges lie together.

    ``log_p`` of an edge is its probability given its node, so a path's
    probability is the product over its edges.
    """

    def __init__(self, units: Sequence[str], words: Vocabulary):
        chars = np.frombuffer("".join(units).encode("utf-32-le"), np.int32)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        self.begin = np.cumsum(sizes) - sizes
        end = np.repeat((self.begin + sizes).astype(np.int32), sizes)
        at, state = np.arange(len(chars), dtype=np.int32), words.root[chars].astype(np.int64)
        found = []
        for size in range(1, words.longest + 1):
            if size > 1:
                inside = at + size <= end[at]
                at, state = at[inside], state[inside]
                state = words.step(state, chars[at + size - 1])
            at, state = at[state >= 0], state[state >= 0]
            whole = words.piece[state] >= 0
            found.append((at[whole], np.full(np.count_nonzero(whole), size, np.int32), words.piece[state[whole]]))
            if size == 1:
                alone = np.ones(len(chars), bool)
                alone[found[0][0]] = False
                rest = np.flatnonzero(alone).astype(np.int32)
                spelt = np.where(chars[rest] < 0x80, words.ascii[chars[rest] & 0x7F], words.size + chars[rest])
                found.append((rest, np.ones(len(rest), np.int32), spelt.astype(np.int32)))
            if not len(at):
                break
        start, size, piece = map(np.concatenate, zip(*found))
        order = np.argsort(start, kind="stable")
        start, size, piece = start[order], size[order], piece[order]
        weight, rare = words.log_p.take(piece, mode="clip"), np.flatnonzero(piece >= words.size)
        octets = 1 + np.searchsorted([0x80, 0x800, 0x10000], piece[rare] - words.size, side="right")
        weight[rare] = octets * words.log_p.min()
        to = start + size
        last = to == end[start]
        total = np.zeros(len(chars) + 1)  # log weight of all cuts from a node to its unit's end
        away = end[start] - start
        order = np.argsort(away.astype(np.uint16) if away.max() < 65536 else away, kind="stable")
        steps = np.flatnonzero(np.diff(away[order], prepend=0))
        for lo, hi in zip(steps, np.append(steps[1:], len(start))):  # from the units' ends backwards
            e = order[lo:hi]
            value = weight[e] + np.where(last[e], 0.0, total[to[e]])
            nodes = np.flatnonzero(np.diff(start[e], prepend=-1))
            top = np.maximum.reduceat(value, nodes)
            spread = np.diff(np.append(nodes, hi - lo))
            total[start[e][nodes]] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, spread)), nodes))
        self.start, self.piece = start, piece
        self.log_p = np.minimum(weight + np.where(last, 0.0, total[to]) - total[start], 0.0)
        self.to = np.where(last, -1, to)
        self.first = np.append(np.flatnonzero(np.diff(start, prepend=-1)), len(start))  # every position has an edge
        # Added up node by node, so that a unit's draws don't depend on the units beside it.
        self.upto, degree = np.exp(self.log_p), np.diff(self.first)
        node = np.arange(len(degree))
        for k in range(1, degree.max()):
            node = node[degree[node] > k]
            self.upto[self.first[node] + k] += self.upto[self.first[node] + k - 1]
        self.upto[self.first[1:] - 1] = 1.0

    def draw(self, units: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path through each unit: the edges, unit after unit, and where each unit's edges begin."""
        node, who, steps = self.begin[units], np.arange(len(units)), []
        while len(who):
            edge, level = self.first[node], uniform(seeds[who], len(steps))
            beyond = np.flatnonzero(level >= self.upto[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[level[beyond] >= self.upto[edge[beyond]]]
            steps.append((who, edge))
            node = self.to[edge]
            who, node = who[node >= 0], node[node >= 0]
        length = np.bincount(np.concatenate([w for w, _ in steps]), minlength=len(units)) if steps else np.zeros(0, int)
        begin = np.append(0, np.cumsum(length))
        path = np.empty(begin[-1], np.int64)
        for k, (who, edge) in enumerate(steps):
            path[begin[who] + k] = edge
        return path, begin

    def others(self, node: int, gone: tuple[int, ...] = ()) -> np.ndarray:
        """The edges of a node but for some."""
        return np.array([e for e in range(self.first[node], self.first[node + 1]) if e not in gone], np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: neighbouring inputs give unrelated outputs."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return ((mix(seeds + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)) >> np.uint64(12)) + 0.5) / 2.0 ** 52


class Path:
    """A path through a text's units: the first edges of another path, a newly drawn rest of one unit, then a draw."""

    def __init__(self, lattice: Lattice, draw: tuple[np.ndarray, np.ndarray], unit: int, end: int,
                 parent: Path | None = None, at: int = 0, tail: Sequence[int] = ()):
        path, self.begin = draw
        self.unit, self.parent, self.at, self.tail = unit, parent, at, tail
        rest = path[self.begin[unit]:self.begin[end]]
        self.edges = np.concatenate([parent.edges[:at], tail, rest]).astype(np.int64) if parent else rest
        self.log_p = lattice.log_p[self.edges]

    def unit_of(self, k: int) -> int:
        """The unit that the path's k-th edge belongs to."""
        if k < self.at:
            return self.parent.unit_of(k)
        k -= self.at + len(self.tail)
        return self.unit - 1 if k < 0 else int(np.searchsorted(self.begin, self.begin[self.unit] + k, side="right")) - 1


def top_paths(lattice: Lattice, draws: list[tuple[np.ndarray, np.ndarray]], lo: int, hi: int,
              seed: int) -> list[tuple[np.ndarray, float, float]]:
    """(edges, log probability, inclusion probability) of one text's highest perturbed paths.

    The text's units are ``lo`` to ``hi`` of each draw; one path comes from each draw, fewer if the text has fewer.
    """
    random = np.random.Generator(np.random.SFC64(seed))

    def pick(options: np.ndarray) -> int:
        return int(options[np.argmax(lattice.log_p[options] - np.log(random.standard_exponential(len(options))))])

    def split(path: Path, at: int, gone: tuple[int, ...], bound: float, reached: bool) -> list:
        """Bounds for the paths, other than ``path``, that share its first ``at`` edges and then take none in ``gone``.

        One bound for each of the next places where such a path may first
        differ, and a last one for all places further on. They lie under
        ``bound``; if the region is known to have reached it, one place gets it.
        """
        edges, log_p = path.edges, path.log_p[at:at + PLACES]
        left = -np.expm1(np.append(log_p, path.log_p[at + PLACES:].sum()))
        left[0] = np.exp(lattice.log_p[lattice.others(lattice.start[edges[at]], gone)]).sum()
        with np.errstate(divide="ignore"):
            mass = path.log_p[:at].sum() + np.append(0.0, np.cumsum(log_p)) + np.log(left)
        bounds = mass - np.log(np.exp(np.minimum(mass - bound, 50.0)) + random.standard_exponential(len(mass)))
        if reached:
            bounds[np.argmax(mass - np.log(random.standard_exponential(len(mass))))] = bound
        return [bounds, path, at, gone]

    paths = [Path(lattice, draws[0], lo, hi)]
    regions = [split(paths[0], 0, (int(paths[0].edges[0]),), float(-np.log(random.standard_exponential())), False)]
    while True:
        bounds, path, at, gone = max(regions, key=lambda r: r[0].max())
        k = int(bounds.argmax())
        bound = float(bounds[k])
        if bound == -np.inf or len(paths) == len(draws):
            break
        bounds[k] = -np.inf
        at, gone = at + k, gone if k == 0 else (int(path.edges[at + k]),)
        if k == len(bounds) - 1:
            regions.append(split(path, at, gone, bound, True))
            continue
        # The place where the path differs takes one of the other edges; the rest of that unit is drawn edge by edge.
        tail = [pick(lattice.others(lattice.start[path.edges[at]], gone))]
        while (node := lattice.to[tail[-1]]) >= 0:
            tail.append(pick(lattice.others(node)))
        paths.append(Path(lattice, draws[len(paths)], path.unit_of(at) + 1, hi, path, at, tail))
        regions.append(split(paths[-1], at, (*gone, tail[0]), bound, False))
    log_p = [float(path.log_p.sum()) for path in paths]
    return [(path.edges, p, float(-np.expm1(-np.exp(min(p - bound, 50.0))))) for path, p in zip(paths, log_p)]


@lru_cache(maxsize=2)
def _model(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@lru_cache(maxsize=2)
def vocabulary(model_file: str, sharpness: float) -> Vocabulary:
    return Vocabulary(model_file, sharpness)


def segment(keys: Sequence[int | None], texts: Sequence[str], words: Vocabulary, samples: int) -> Iterator[tuple]:
    """(key, sample, log probability, inclusion, pieces) of each text's samples, in perturbed order."""
    cut = [words.units(t) for t in texts]
    names = dict.fromkeys(chain.from_iterable(cut))
    number = {u: i for i, u in enumerate(names)}
    sizes = np.fromiter(map(len, cut), np.int64, len(cut))
    units = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
    begin = np.append(0, np.cumsum(sizes))
    roots = mix(np.array([(k or 0) % 2 ** 64 for k in keys], np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    place = (np.arange(len(units)) - np.repeat(begin[:-1], sizes)).astype(np.uint64)
    lattice = Lattice(list(names), words) if names else None
    with np.errstate(over="ignore"):
        draws = [lattice.draw(units, mix(np.repeat(mix(roots + np.uint64(s)), sizes) + place)) for s in range(samples)
                 ] if names else []
    for i, key in enumerate(keys):
        if not sizes[i]:
            yield key, 1, 0.0, 1.0, np.zeros(0, np.int32)
            continue
        for s, (edges, log_p, inclusion) in enumerate(top_paths(lattice, draws, begin[i], begin[i + 1], int(roots[i]))):
            yield key, s + 1, log_p, inclusion, words.expand(lattice.piece[edges])


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = 2, sharpness: float = 1.0,
                         id_col: str = "doc_id", text_col: str = "text", decoded: str | None = None) -> DataFrame:
    """(doc_id, sample, log_prob, inclusion, pieces): up to ``samples`` distinct segmentations of every whole text.

    inclusion is the chance that a segmentation is among those kept, given the
    noise of the first one left out; 1 / inclusion weights unbiased sums over
    all segmentations. A text with fewer segmentations gives them all. Null and
    empty texts give one row without pieces; a null id is kept and seeds as
    zero. Repeated rows give the same samples. Other columns aren't read. An
    empty table gives an empty result. ``decoded`` names a further column for
    the text that the pieces stand for, as :func:`decode_pieces` gives it.
    """
    schema = {"doc_id": "long", "sample": "int", "log_prob": "double", "inclusion": "double", "pieces": "array<int>"}
    if decoded:
        schema[decoded] = "string"

    def work(parts) -> Iterator:
        words = vocabulary(model_file, sharpness)
        for ids, texts in parts:
            columns = list(zip(*segment(ids, [t.decode() for t in texts], words, samples)))
            yield [*columns, list(map(words.decode, columns[4]))] if decoded else columns

    return map_slices(docs.select(F.col(id_col).cast("long"), utf8(text_col)), work, schema, rows=512, size=SLICE_BYTES)


def decode_pieces(rows: DataFrame, model_file: str, pieces_col: str = "pieces", into: str = "decoded") -> DataFrame:
    """``rows`` with the text that each array of pieces stands for; null for a null array."""
    @F.pandas_udf("string")
    def text(arrays: pd.Series) -> pd.Series:
        model = _model(model_file)
        return pd.Series([None if a is None else model.decode(a.tolist()) for a in arrays], dtype=object)

    return rows.withColumn(into, text(F.col(pieces_col)))
