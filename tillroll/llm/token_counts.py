"""Token counts of whole texts, looked up by pre-token instead of encoding each text.

A byte-level BPE tokenizer first splits a text into pre-tokens and encodes each
by itself, so a text's count is the sum over its pre-tokens. Most of them are
few and frequent: their lengths go to every worker in one compact table. A
worker encodes any other pre-token the first time it meets it and remembers
the length. No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrow import map_slices, utf8

# How byte-level BPE tokenizers of this family split a text; the second form is the same for ASCII, and faster.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPLIT_ASCII = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
FREQUENT = 50_000
FREQUENT_PER_TASK = 4_096
CACHE = 400_000


def pre_tokens(text: str) -> list[str]:
    return (SPLIT_ASCII if text.isascii() else SPLIT).findall(text)


@lru_cache(maxsize=2)
def load(tokenizer_file: str) -> tuple[Tokenizer, list[str]]:
    """The tokenizer and its special strings, which it takes out of a text before splitting."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    return Tokenizer.from_str(json.dumps(spec)), [t["content"] for t in spec["added_tokens"]]


class TokenLengths(dict):
    """Pre-token to number of tokens; unknown ones are encoded once and kept, up to a bound."""

    def __init__(self, tokenizer_file: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer, self.special = load(tokenizer_file)

    def __missing__(self, piece: str) -> int:
        n = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.__getitem__, pre_tokens(text)))

    def trim(self) -> None:
        if len(self) > CACHE:
            self.clear()
            self.update(self.frequent)


def frequent_pre_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> dict[str, int]:
    """Lengths of at most ``FREQUENT`` pre-tokens.

    Every task reads all its texts and names its own most frequent ones. The
    table only saves work: which pre-tokens it holds never changes a count.
    """
    def work(parts) -> Iterator:
        counts: Counter = Counter()
        for (texts,) in parts:
            counts.update(chain.from_iterable(pre_tokens(t.decode()) for t in texts))
            if len(counts) > CACHE:
                counts = Counter(dict(counts.most_common(CACHE // 4)))
        top = counts.most_common(FREQUENT_PER_TASK)
        yield [p for p, _ in top], [n for _, n in top]

    rows = (map_slices(docs.select(utf8(text_col)), work, {"piece": "string", "n": "long"}).groupBy("piece")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT).collect())
    tokenizer, _ = load(tokenizer_file)
    return {r.piece: len(tokenizer.encode(r.piece, add_special_tokens=False).ids) for r in rows}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text, as the tokenizer itself counts.

    Nothing is added at either end; special strings inside a text count as the
    tokenizer takes them by default. Null texts count as empty. Repeated rows
    give repeated results, and other columns aren't read. The file must be
    readable under this path on every worker.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pre_tokens(docs, tokenizer_file, text_col))

    def work(parts) -> Iterator:
        lengths = TokenLengths(tokenizer_file, frequent.value)
        for ids, texts in parts:
            counts = [lengths.count(t.decode()) for t in texts]
            yield ids, list(map(len, texts)), counts, [n > limit for n in counts]
            lengths.trim()

    return map_slices(docs.select(F.col(id_col).cast("long"), utf8(text_col)), work,
                      {"doc_id": "long", "n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"})
