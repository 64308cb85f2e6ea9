"""A hidden Markov language model over words, trained and scored on whole documents.

The most frequent words are the model's symbols; all others share one more,
and are told apart within it by their counts. This last factor is the same in
every state. Tasks hold the counts of frequent words alone; those of rare words
are added by a join, so no table of all words is ever held in memory.

Every round of training reads the whole training set: each task sums what it
expects of its texts, and the sums, whose size doesn't depend on the texts,
give the next model. Rounds go on until the likelihood settles.

Texts are cut into stretches that advance side by side. A stretch maps the
state before it to the state after it, and these maps are chained, so forward
probabilities are exact for texts of any length.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_slices, utf8
from tillroll.session import reliable_checkpoint

STATES = 6
SYMBOLS = 8_192
KNOWN_WORDS = 65_536
KNOWN_BYTES = 64  # longer words count as rare, which bounds the table of known ones
SETTLED = 0.02  # nats a token
START_DOCS, START_BYTES = 1_000, 20_000
START_ROUNDS = 12
STRETCH = 64
END = b""  # no word is empty
COUNTED = 200_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """Start, transition and emission probabilities; the last two symbols are a text's end and any other word."""
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # symbols x states


class Stretches:
    """Texts cut into stretches of at most ``STRETCH`` symbols, longest first so that those still running lie in front."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray):
        counts = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), counts)
        part = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = (np.cumsum(sizes) - sizes)[text] + part * STRETCH
        length = np.minimum(STRETCH, sizes[text] - part * STRETCH)
        order = np.argsort(-length, kind="stable")
        self.begin, self.length, self.first = begin[order], length[order], part[order] == 0
        self.symbols = symbols
        self.running = [int(np.searchsorted(-self.length, -t, side="left")) for t in range(length.max())]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        # For the k-th stretch of each text: which texts have one, and where it lies.
        self.rounds = [(text[rows], place[rows]) for k in range(counts.max()) for rows in [np.flatnonzero(part == k)]]

    def at(self, t: int) -> np.ndarray:
        return self.symbols[self.begin[:self.running[t]] + t]


def _scaled(x: np.ndarray, axes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    total = x.sum(axis=axes, keepdims=True)
    return x / total, np.log(total).reshape(len(x))


def forward(model: Model, parts: Stretches, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log likelihood of each text; the maps of all stretches; the state probabilities before each stretch."""
    states = len(model.start)
    maps = np.where(parts.first[:, None, None], np.eye(states), model.step) * model.emit[parts.at(0)][:, None, :]
    logs = np.zeros(len(maps))
    for t in range(1, len(parts.running)):
        n = parts.running[t]
        maps[:n] = (maps[:n].reshape(-1, states) @ model.step).reshape(n, states, states) * model.emit[parts.at(t)][:, None, :]
        if t % 8 == 0:
            maps[:n], log = _scaled(maps[:n], (1, 2))
            logs[:n] += log
    state = np.tile(model.start, (n_texts, 1))
    before, total = np.empty((len(maps), states)), np.zeros(n_texts)
    for texts, places in parts.rounds:
        before[places] = state[texts]
        state[texts], log = _scaled(np.einsum("ns,nst->nt", state[texts], maps[places]), (1,))
        total[texts] += log + logs[places]
    return total, maps, before


def expected_counts(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Baum-Welch: expected starts, transitions and emissions over whole texts, and their log likelihood."""
    parts, states = Stretches(symbols, sizes), len(model.start)
    likelihood, maps, before = forward(model, parts, len(sizes))
    after, later = np.ones_like(before), np.ones((len(sizes), states))
    for texts, places in reversed(parts.rounds):
        after[places] = later[texts]
        later[texts], _ = _scaled(np.einsum("nst,nt->ns", maps[places], later[texts]), (1,))
    seen = [before]
    for t in range(len(parts.running)):
        n = parts.running[t]
        state = seen[-1][:n] @ model.step
        if t == 0:
            state[parts.first] = before[parts.first]
        seen.append(_scaled(state * model.emit[parts.at(t)], (1,))[0])
    starts, steps = np.zeros(states), np.zeros((states, states))
    for t in reversed(range(len(parts.running))):
        n = parts.running[t]
        share, _ = _scaled(seen[t + 1] * after[:n], (1,))
        seen[t + 1] = share  # what was there isn't needed again
        weight = model.emit[parts.at(t)] * after[:n]
        inner = ~parts.first if t == 0 else slice(None)
        if t == 0:
            starts += share[parts.first].sum(axis=0)
        previous, w = seen[t][:n][inner], weight[inner]
        steps += model.step * (previous.T @ (w / ((previous @ model.step) * w).sum(axis=1, keepdims=True)))
        back = weight @ model.step.T
        after[:n] = back / back.sum(axis=1, keepdims=True)
    met = np.concatenate([parts.at(t) for t in range(len(parts.running))])
    emitted = [np.bincount(met, np.concatenate([share[:, s] for share in seen[1:]]), len(model.emit)) for s in range(states)]
    return starts, steps, np.stack(emitted, axis=1), float(likelihood.sum())


def estimate(starts: np.ndarray, steps: np.ndarray, emitted: np.ndarray, symbol_share: np.ndarray) -> Model:
    """Probabilities from expected counts, smoothed towards even steps and the symbols' overall shares."""
    states, prior = len(starts), 1000.0
    return Model((starts + 1) / (starts.sum() + states),
                 (steps + 1) / (steps.sum(axis=1, keepdims=True) + states),
                 (emitted + prior * symbol_share[:, None]) / (emitted.sum(axis=0) + prior))


def first_model(symbols: np.ndarray, sizes: np.ndarray, symbol_share: np.ndarray, states: int) -> Model:
    """Start values from a few texts, each first taken to stay mostly in one random state."""
    random = np.random.default_rng(0)
    owner = np.repeat(random.integers(0, states, len(sizes)), sizes)
    emitted = np.stack([np.bincount(symbols[owner == s], minlength=len(symbol_share)) for s in range(states)], axis=1)
    # Without any texts, chance alone tells the states apart.
    model = estimate(np.ones(states), 200.0 * np.eye(states) + 1, emitted + random.random(emitted.shape), symbol_share)
    for _ in range(START_ROUNDS if len(sizes) else 0):
        model = estimate(*expected_counts(model, symbols, sizes)[:3], symbol_share)
    return model


def words_of(text: bytes) -> list[bytes]:
    """The text's words, A-Z lower-cased, and its end."""
    words = text.lower().split()
    words.append(END)
    return words


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, each text's end included as the empty word; ``texts`` has one binary column."""
    def work(parts) -> Iterator:
        counts: Counter = Counter()
        for (bodies,) in parts:
            counts.update(chain.from_iterable(map(words_of, bodies)))
            if len(counts) > COUNTED:
                yield list(counts), list(counts.values())
                counts.clear()
        yield list(counts), list(counts.values())

    return map_slices(texts, work, {"word": "binary", "n": "long"}).groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[Row]:
    """The most frequent words with their counts, commonest first: at most ``most``, equal counts all in or all out."""
    short = counts.where(F.octet_length("word").between(1, KNOWN_BYTES))
    # One row for each count that occurs: few, however many words there are.
    upto = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = (short.groupBy("n").agg(F.count("*").alias("words")).select("n", upto.alias("upto"))
             .where(F.col("upto") <= most).agg(F.min("n").alias("n")).first().n)
    return [] if least is None else sorted(short.where(F.col("n") >= least).collect(), key=lambda r: (-r.n, r.word))


def train(texts: DataFrame, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], model: Model,
          symbol_share: np.ndarray, n_tokens: int, settled: float = SETTLED) -> Model:
    """Baum-Welch rounds over all of ``texts`` until one gains less than ``settled`` a token in log likelihood."""
    states, symbols = model.emit.shape[1], len(model.emit)
    columns, before = [f"s{s}" for s in range(states)], -np.inf
    while n_tokens:
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def count(parts) -> Iterator:
            """A row for each symbol met; transitions, starts and the likelihood follow as symbols below zero."""
            current = shared.value
            sums = [np.zeros(states), np.zeros((states, states)), np.zeros((symbols, states)), 0.0]
            for (bodies,) in parts:
                sums = [total + more for total, more in zip(sums, expected_counts(current, *encode(bodies)))]
            starts, steps, emitted, likelihood = sums
            met = np.flatnonzero(emitted.any(axis=1))
            table = np.vstack([emitted[met], steps, starts, np.full(states, likelihood)])
            yield np.append(met, -np.arange(1, states + 3)), *table.T

        rows = (map_slices(texts, count, {"symbol": "long"} | dict.fromkeys(columns, "double")).groupBy("symbol")
                .agg(*[F.sum(c).alias(c) for c in columns]).toPandas())  # at most one row for each symbol
        table = np.zeros((symbols + states + 2, states))
        table[rows.symbol.to_numpy()] = rows[columns].to_numpy()
        model = estimate(table[-states - 1], table[[-i for i in range(1, states + 1)]], table[:symbols], symbol_share)
        likelihood = table[-states - 2, 0] / n_tokens
        log.info("log likelihood a token before this round: %.4f", likelihood)
        if likelihood - before < settled:
            break
        before = likelihood
    return model


def score_likelihood(docs: DataFrame, training: Column, states: int = STATES, symbols: int = SYMBOLS,
                     known_words: int = KNOWN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every whole text.

    ``training`` says which rows to learn from. Tokens are words parted by
    white space, A-Z lower-cased, and one end. n_known counts tokens seen in
    training; base_score is the log10 probability of independent words with
    half a count added, score that of the hidden Markov model, in which the
    ``symbols`` most frequent words have probabilities of their own in each
    state. Null texts count as empty. Repeated rows score alike. Without
    training rows every word is unknown; an empty table gives no rows. Other
    columns aren't read.

    Training starts from about ``START_DOCS`` shorter texts, chosen by a hash;
    all its later rounds read the whole training set.
    """
    spark = docs.sparkSession
    rows = docs.where(training).select(F.xxhash64(id_col, text_col).alias("hash"), utf8(text_col).alias("body"))
    learnt = rows.select("body")
    counts = reliable_checkpoint(word_counts(learnt))
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words"),
                       F.sum(F.when(F.octet_length("word") == 0, F.col("n"))).alias("texts")).first()
    n_all, n_words, n_texts = total.n or 0, total.words, total.texts or 0
    top = frequent_words(counts, known_words)
    number = {END: 0} | {bytes(r.word): i for i, r in enumerate(top, 1)}
    seen = np.array([n_texts] + [r.n for r in top], float)
    own = min(len(seen), symbols + 1)  # symbols of one word each; the next stands for all other words
    other_tokens, other_words = n_all - int(seen[:own].sum()), n_words - np.count_nonzero(seen[:own])
    share = np.append(seen[:own] + 0.5, other_tokens + 0.5 * (other_words + 1))
    share /= share.sum()
    base = np.log10((seen + 0.5) / (n_all + 0.5 * (n_words + 1)))
    within = np.log10((seen + 0.5) / (other_tokens + 0.5 * (other_words + 1)))
    within[:own] = 0
    # The last place is that of words not in the table.
    shared = spark.sparkContext.broadcast((number, *(np.append(x, 0) for x in (seen > 0, base, within))))

    def look_up(words: list[list[bytes]], known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        return np.fromiter(map(known.get, chain.from_iterable(words), repeat(len(known))), np.int64, sizes.sum()), sizes

    def encode(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = look_up(list(map(words_of, bodies)), shared.value[0])
        return np.minimum(ids, own), sizes

    sample = (rows.where((F.octet_length("body") < START_BYTES) & (F.pmod("hash", F.lit(max(n_texts, 1))) < START_DOCS))
              .select("body").limit(2 * START_DOCS).collect())
    model = train(learnt, encode, first_model(*encode([bytes(r.body) for r in sample]), share, states), share, n_all)
    trained = spark.sparkContext.broadcast(model)

    def score(parts) -> Iterator:
        """A row with the sums over known words for each text, and one for each of its other words."""
        (known, is_seen, log_base, log_within), hmm = shared.value, trained.value
        for keys, numbers, bodies in parts:
            words = list(map(words_of, bodies))
            ids, sizes = look_up(words, known)
            likelihood = forward(hmm, Stretches(np.minimum(ids, own), sizes), len(sizes))[0] / np.log(10)
            begin = np.cumsum(sizes) - sizes
            # No word holds a space, so these keys meet no count and spread over all tasks.
            yield (keys, numbers, [b" %d" % n for n in numbers], [None] * len(keys), sizes,
                   np.add.reduceat(is_seen[ids].astype(np.int64), begin), np.add.reduceat(log_base[ids], begin),
                   likelihood + np.add.reduceat(log_within[ids], begin))
            rest = [(k, i, w, n) for k, i, ws in zip(keys, numbers, words) for w, n in Counter(w for w in ws if w not in known).items()]
            if rest:
                yield *zip(*rest), *[[None] * len(rest)] * 4

    # The row number tells repeated ids apart.
    numbered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                           utf8(text_col).alias("body"))
    parts = map_slices(numbered, score,
                       {"doc_id": "long", "row": "long", "word": "binary", "times": "int", "n_tokens": "long", "n_known": "long",
                        "base_score": "double", "score": "double"})
    c = F.coalesce(F.col("n"), F.lit(0))
    per_base = F.log10((c + 0.5) / (n_all + 0.5 * (n_words + 1)))
    per_score = F.log10((c + 0.5) / (other_tokens + 0.5 * (int(other_words) + 1)))
    times = F.col("times")
    summed = (parts.join(counts, "word", "left").groupBy("doc_id", "row").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.coalesce("n_known", F.when(c > 0, times).otherwise(0))).alias("n_known"),
        F.sum(F.coalesce("base_score", times * per_base)).alias("base_score"),
        F.sum(F.coalesce("score", times * per_score)).alias("score")))
    return summed.select("doc_id", "n_tokens", "n_known",
                         F.lit(n_all).cast("long").alias("train_tokens"), "base_score", "score")
