"""Removal of multi-line passages that repeat anywhere in a corpus.

A window of two lines moves over each text line by line, blank lines left out,
so a heading or any other single line is never a passage. A passage repeats
exactly if all its windows do, whatever stands before or after it, so the
lines of every window that occurred before are cut out. The first occurrence of
a window, by id and then by place, stays, and so does that of every line.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import fresh, map_slices, utf8
from tillroll.session import reliable_checkpoint

WINDOW_LINES = 2


def windows(text: bytes, digest: Callable[[bytes], bytes] = xxhash.xxh3_128_digest) -> list[tuple[int, bytes]]:
    """(first line's number, both lines' digests) of every two neighbouring lines; blank lines aren't counted."""
    digests = [digest(line) for line in text.split(b"\n") if line.strip()]
    return [(i, a + b) for i, (a, b) in enumerate(zip(digests, digests[1:]))]


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[bytes], bytes] = xxhash.xxh3_128_digest) -> DataFrame:
    """(id, line) of every window to remove: all that start after the end of the first with the same lines."""
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), utf8(text_col))

    def different_lines(parts) -> Iterator:
        for _, bodies in parts:
            lines = {line for text in bodies for line in text.split(b"\n")}
            yield [digest(line) for line in lines], lines

    def places(parts) -> Iterator:
        """A row for each window of a slice, with all its places there, so that common ones make few rows."""
        for ids, bodies in parts:
            found = defaultdict(lambda: ([], []))
            for i, text in zip(ids, bodies):
                for line, window in windows(text, digest):
                    at = found[window]
                    at[0].append(i)
                    at[1].append(line)
            yield list(found), [ids for ids, _ in found.values()], [lines for _, lines in found.values()]

    # The lines' bytes are compared here. A digest that two different lines
    # share identifies neither, so windows with such lines stay.
    unclear = reliable_checkpoint(map_slices(texts, different_lines, {"half": "binary", "line": "binary"})
                                  .repartition("half").distinct().groupBy("half").count().where("count > 1").select("half"))
    found = map_slices(texts, places, {"window": "binary", "ids": "array<long>", "lines": "array<int>"})
    if not unclear.isEmpty():
        size = F.octet_length("window") / 2
        for half in (F.substring("window", F.lit(1), size.cast("int")), F.substring("window", (size + 1).cast("int"), size.cast("int"))):
            found = found.withColumn("half", half).join(unclear, "half", "left_anti").drop("half")
    at = F.arrays_zip(F.col("ids").alias("id"), F.col("lines").alias("line"))
    found = found.select("window", at.alias("at"))
    first = (found.groupBy("window").agg(F.min(F.array_min("at")).alias("first"), F.max(F.array_max("at")).alias("last"))
             .where("first <> last").select("window", "first"))
    return (found.join(first, "window").select("first", F.inline("at"))
            .where(f"id > first.id or line >= first.line + {WINDOW_LINES}").select("id", "line"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length_col: str | None = None) -> DataFrame:
    """``docs`` with later occurrences of repeated multi-line passages cut out of the text.

    Rows, columns and their order stay; ``length_col``, if given, is set to the
    new length of changed texts. A text that held nothing else becomes empty;
    null texts stay null, and rows without an id, or texts of one line, as they are.
    Rows with one id share its removals, so their texts should be the same.
    """
    key, cut, new = (fresh(docs, name) for name in ("cut_id", "cut_lines", "cut_text"))
    removals = (repeated_windows(docs, id_col, text_col).groupBy("id")
                .agg(F.collect_set("line").alias(cut)).withColumnRenamed("id", key))
    joined = docs.join(removals, docs[id_col] == removals[key], "left")

    @F.pandas_udf("string")
    def without(texts, cuts):
        import pandas as pd
        return pd.Series([None if t is None else _without(t, set(c)) for t, c in zip(texts, cuts)], dtype=object)

    changed = F.col(cut).isNotNull() & F.col(text_col).isNotNull()
    out = joined.withColumn(new, F.coalesce(without(F.when(changed, F.col(text_col)), F.col(cut)), F.col(text_col)))
    values = {text_col: F.col(new)}
    if length_col:
        values[length_col] = F.when(changed, F.char_length(new)).otherwise(F.col(length_col))
    return out.select(*[values[c].cast(docs.schema[c].dataType).alias(c) if c in values else F.col(f"`{c}`")
                        for c in docs.columns])


def _without(text: str, starts: set[int]) -> str:
    """The text without the windows that begin at ``starts``, each line with the blank ones after it."""
    kept, number, gone = [], -1, False
    for line in re.findall(r"[^\n]*\n|[^\n]+", text):
        if line.encode().strip():
            number += 1
            gone = number in starts or number - 1 in starts
        if not gone:
            kept.append(line)
    return "".join(kept)
