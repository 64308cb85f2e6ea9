"""Document quality from a classifier's evidence and the standing of the document's site and section.

The classifier is a logistic regression over figures of style. Summed over all
documents, its evidence gives each site and each section of a site a share of
good documents. Small groups tell little, so a section's share is shrunk
towards its site's and a site's towards the whole corpus's, by as much as the
spread between groups warrants (empirical Bayes). The section's share then
takes the place of the overall share in a document's odds. A document's own
evidence is left out of its groups' shares, so it counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import fresh, utf8
from tillroll.session import reliable_checkpoint

TRAINING_ROWS = 20_000
BROADCAST_BYTES = 16 << 20
LOWER, UPPER = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS, MARKS = b"0123456789", b"!#$%&*+/<=>@[\\]^_`{|}~"


def style(text: bytes) -> list[float]:
    """Figures of style of a whole text: each is a share or a logarithm, all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * 10
    size, n = len(text), len(words)
    upper, lower, digits, marks = (size - len(text.translate(None, kind)) for kind in (UPPER, LOWER, DIGITS, MARKS))
    lines = text.split(b"\n")
    return [
        np.log1p(n), upper / (upper + lower + 1), digits / size, marks / size,
        sum(map(bytes.__eq__, words, words[1:])) / n, len(set(words)) / n ** 0.8, len(set(lines)) / len(lines),
        np.log1p(size / n), np.log1p(size / len(lines)), np.log1p(marks),
    ]


def _terms(figures: np.ndarray) -> np.ndarray:
    return np.hstack([figures, np.sqrt(np.abs(figures)), figures ** 2])


@dataclass(frozen=True)
class Evidence:
    """A fitted classifier: weights of the standardised terms, and the share of good rows it learnt from."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    share: float

    def log_odds(self, figures: np.ndarray) -> np.ndarray:
        x = (_terms(figures) - self.mean) / self.scale
        return np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)


def fit(figures: np.ndarray, good: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Evidence:
    """Logistic regression by Newton's method. With one class or no rows, every document gets the smoothed share."""
    share = (good.sum() + 1) / (len(good) + 2)
    terms = _terms(figures.reshape(-1, 10))
    mean = terms.mean(axis=0) if len(terms) else np.zeros(30)
    scale = (terms.std(axis=0) if len(terms) else np.zeros(30)) + 1e-6
    x = np.hstack([np.ones((len(terms), 1)), (terms - mean) / scale])
    weights = np.zeros(31)
    weights[0] = np.log(share / (1 - share))
    if 0 < good.sum() < len(good):
        penalty = np.full(31, ridge)
        penalty[0] = 1e-6
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
            weights = weights - np.linalg.solve(hessian, x.T @ (p - good) + penalty * weights)
    return Evidence(mean, scale, weights, float(share))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> Evidence:
    """Fit the classifier on at most ``max_rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("key"), (F.col(label_col) > 0).cast("double").alias("good"))
              .orderBy(F.xxhash64("key"), "good").limit(max_rows))

    @F.pandas_udf("array<double>")
    def figures(texts: pd.Series) -> pd.Series:
        return texts.map(style)

    rows = (docs.select(F.col(id_col).alias("key"), utf8(text_col).alias("body")).join(F.broadcast(chosen), "key")
            .select("good", figures("body").alias("figures")).toPandas())
    return fit(np.array(rows.figures.tolist(), float), rows.good.to_numpy(float))


def _shrunk(total: Column, n: Column, towards: Column, strength: Column) -> Column:
    return (total + strength * towards) / (n + strength)


def _strength(groups: DataFrame) -> float:
    """How many documents the shared prior is worth, from the spread between groups (method of moments).

    ``groups`` has n, total and the mean each group is shrunk towards.
    """
    row = groups.agg(F.sum("n").alias("n"), F.count("*").alias("k"),
                     F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - F.col("towards"), 2)).alias("spread"),
                     F.avg(F.col("towards") * (1 - F.col("towards"))).alias("within")).first()
    if not row.n or row.k < 2 or not row.within:
        return 100.0
    between = (row.spread - row.k * row.within) / row.n
    return float(min(1e6, max(1.0, row.within / between - 1))) if between > 0 else 1e6


def group_totals(scored: DataFrame) -> tuple[DataFrame, float, float, float]:
    """What the shares of all sites and sections follow from, given rows of site, section and p, a document's chance of being good.

    A table of (site, section, site_n, site_total, n, total); the whole corpus's share; how many documents it is
    worth to a site; and how many a site's share is worth to a section.
    """
    sections = reliable_checkpoint(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("total")))
    whole = sections.agg((F.sum("total") / F.sum("n")).alias("share")).first().share or 0.5
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("total").alias("site_total"))
    for_site = _strength(sites.select(F.col("site_n").alias("n"), F.col("site_total").alias("total"), F.lit(whole).alias("towards")))
    sections = sections.join(sites, "site").select("site", "section", "site_n", "site_total", "n", "total")
    share = _shrunk(F.col("site_total"), F.col("site_n"), F.lit(whole), F.lit(for_site))
    return sections, whole, for_site, _strength(sections.select("n", "total", share.alias("towards")))


def _small(groups: DataFrame) -> bool:
    size = groups.agg(F.sum(F.octet_length("site") + F.octet_length("section") + 64).alias("bytes")).first().bytes
    return (size or 0) <= BROADCAST_BYTES


def score_quality(docs: DataFrame, evidence: Evidence, site_col: str = "source", section_col: str = "lang",
                  text_col: str = "text") -> DataFrame:
    """A struct column ``quality`` added to ``docs``: evidence, site_share, section_share, score.

    evidence is the classifier's log odds for the text alone; the shares are
    those of the other documents of its site and section; score, the final
    probability of a good document. Null sites and sections count as empty
    names, null texts as empty. Repeated rows score alike and an empty table
    stays empty. A column named quality, in any case, is replaced.
    """
    @F.pandas_udf("double")
    def log_odds(texts: pd.Series) -> pd.Series:
        return pd.Series(evidence.log_odds(np.array([style(t) for t in texts], float).reshape(-1, 10)))

    def name(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    def logit(share: Column) -> Column:
        return F.log(share / (1 - share))

    docs = docs.drop("quality")
    odds, site, section = (fresh(docs, c) for c in ("log_odds", "site_name", "section_name"))
    scored = docs.select("*", log_odds(utf8(text_col)).alias(odds), name(site_col).alias(site),
                         name(section_col).alias(section))
    good = 1 / (1 + F.exp(-F.col(odds)))
    groups, whole, for_site, for_section = group_totals(
        scored.select(F.col(site).alias("site"), F.col(section).alias("section"), good.alias("p")))
    groups = reliable_checkpoint(groups)
    totals = [fresh(docs, c) for c in ("site_n", "site_total", "section_n", "section_total")]
    small = _small(groups)
    groups = groups.toDF(site, section, *totals)
    joined = scored.join(F.broadcast(groups) if small else groups, [site, section])
    site_n, site_total, n, total = map(F.col, totals)
    site_share = _shrunk(site_total - good, site_n - 1, F.lit(whole), F.lit(for_site))
    section_share = _shrunk(total - good, n - 1, site_share, F.lit(for_section))
    final = F.col(odds) + logit(section_share) - logit(F.lit(evidence.share))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns],
                         F.struct(F.col(odds).alias("evidence"), site_share.alias("site_share"),
                                  section_share.alias("section_share"),
                                  (1 / (1 + F.exp(-final))).alias("score")).alias("quality"))


def keep_good(docs: DataFrame, evidence: Evidence, least: float = 0.5, **columns: str) -> DataFrame:
    """The rows of ``docs`` whose final score is at least ``least``, with their columns unchanged."""
    kept = fresh(docs, "kept_quality")
    names = [c if c.lower() != "quality" else kept for c in docs.columns]
    rows = score_quality(docs.toDF(*names), evidence, **columns).where(F.col("quality.score") >= least)
    return rows.drop("quality").toDF(*docs.columns)
