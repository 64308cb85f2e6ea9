"""Mistyped product names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint


def _parts(names: DataFrame, edits: int, moved: int) -> DataFrame:
    """Parts of each name, cut into one more than there may be edits: one part at least comes through unchanged.

    With ``moved`` above zero, the name is cut as others would be whose length differs by up to as many characters,
    and each part is taken from up to as many places to either side. A part is given as one number that stands for its
    text, place and stock code, so that long names aren't repeated with each of their parts.
    """
    def each(low: int, high: int) -> Column:
        return F.explode(F.sequence(F.lit(low), F.lit(high)))

    length = F.length("upper")
    cut = (names.select("stock_code", "id", "lines", "upper", each(-moved, moved).alias("longer"))
           .select("stock_code", "id", "lines", "upper", (length + F.col("longer")).alias("size"), each(0, edits).alias("part")).where("size >= 0"))
    begin, end = (F.floor(F.col("size") * (F.col("part") + k) / (edits + 1)).cast("int") for k in (0, 1))
    placed = (cut.select("stock_code", "id", "lines", "upper", "size", "part", (end - begin).alias("long"), begin.alias("begin"), each(-moved, moved).alias("shift"))
              .select("*", (F.col("begin") + F.col("shift")).alias("at")).where((F.col("at") >= 0) & (F.col("at") + F.col("long") <= length)))
    piece = F.substring("upper", F.col("at") + 1, F.col("long"))
    return placed.select("id", "lines", F.xxhash64("stock_code", "size", "part", piece).alias("piece")).distinct()


def product_name_variants(lines: DataFrame, edits: int = 2) -> DataFrame:
    """Descriptions within ``edits`` edits of one on more lines of the same stock code, with that one as suggestion.

    Letter case makes no difference to the edits. Of several near descriptions the one on the most lines is suggested, then
    the one with fewer edits, then the first by code point. Lines without a code or description are left out.

    Names aren't compared with all others of their code: only those that share a part at about the same place can be near.
    """
    names = reliable_checkpoint(lines.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
                                .groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("lines"))
                                .withColumn("id", F.monotonically_increasing_id()).withColumn("upper", F.upper("description")))
    several = names.join(names.groupBy("stock_code").count().where("count > 1").select("stock_code"), "stock_code", "left_semi")
    # A name on a single line is never suggested, and most mistyped ones are on one line.
    common = _parts(several.where("lines > 1"), edits, 0).select("piece", F.col("id").alias("other"), F.col("lines").alias("more"))
    pairs = _parts(several, edits, edits).join(common, "piece").where("more > lines").select("id", "other").distinct()
    counted = names.select("id", "stock_code", "description", "lines", "upper")
    other = names.select(F.col("id").alias("other"), F.col("stock_code").alias("other_code"), F.col("upper").alias("other_upper"),
                         F.col("description").alias("suggested"), F.col("lines").alias("suggested_lines"))
    # Different parts may share a number, so the codes are compared as well.
    better = (pairs.join(counted, "id").join(other, "other").where("stock_code = other_code")
              .withColumn("edits", F.levenshtein("upper", "other_upper", edits)).where("edits >= 0"))
    best = F.min(F.struct((-F.col("suggested_lines")).alias("order"), "edits", "suggested", "suggested_lines"))
    return (better.groupBy("stock_code", "description", "lines").agg(best.alias("best"))
            .select("stock_code", "description", "lines", "best.suggested", "best.suggested_lines", "best.edits"))
