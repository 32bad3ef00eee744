"""Document quality learned from preference pairs (Bradley-Terry).

Every pair sets a labelled good document against a labelled bad one.  A linear
score is fitted so that the logistic function of the score difference predicts
the preferred side, which needs only feature differences and no intercept.  The
cut between accepted and rejected is a quantile of the scores of all labelled
documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlog.llm.quality_rules import build_ledger
from flightlog.operators.ordered import global_position
from flightlog.session import store

# Features as SQL over the measurements of ``quality_rules``: all are finite
# for empty texts, and none grows without bound except the slow logarithm.
FEATURES = {
    "symbols": "n_symbols / (word_chars + 1)",
    "capitals": "n_capitals / (n_letters + 1)",
    "repeats": "n_repeat_words / (n_words + 1)",
    "echoes": "n_echo_words / (n_words + 1)",
    "same_lines": "n_dup_lines / (n_lines + 1)",
    "distinct": "n_distinct_words / (n_words + 1)",
    "word_length": "least(word_chars / (n_words + 1), 30) / 10",
    "length": "ln(n_words + 1) / 10",
}
PARTNERS = 16  # good documents set against each bad one
CUT_SCORE = 0.3  # the score that the cut between good and bad is mapped to


@dataclass(frozen=True)
class Ranking:
    """Weights by feature, and the raw score and spread that place the cut."""

    weights: dict[str, float]
    cut: float
    spread: float

    def score(self) -> Column:
        """Score from 0 to 1 over the measurement columns; ``CUT_SCORE`` at the cut."""
        raw = F.lit(0.0)
        for name, weight in self.weights.items():
            raw = raw + F.lit(weight) * F.expr(FEATURES[name]).cast("double")
        shifted = (raw - F.lit(self.cut)) / F.lit(self.spread) + F.lit(float(np.log(CUT_SCORE / (1 - CUT_SCORE))))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-shifted))


def _raw(weights: list[float], columns: list[str]) -> Column:
    return reduce(add, [F.col(c) * F.lit(float(w)) for c, w in zip(columns, weights)])


def preference_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Feature differences of every bad row to ``PARTNERS`` good ones, picked by a hash of the bad row's key."""
    names = list(FEATURES)
    good = store(global_position(rows.where("_label = 1").select(*names), names, "_place"), "good-documents")
    bad = rows.where("_label = 0").select(key, F.struct(*names).alias("_bad"), F.explode(F.sequence(F.lit(1), F.lit(PARTNERS))).alias("_n"))
    place = F.pmod(F.xxhash64(key, "_n"), F.lit(max(good.count(), 1))) + 1
    pairs = bad.withColumn("_place", place).join(good, "_place")
    return pairs.select(*[(F.col(n) - F.col(f"_bad.{n}")).alias(n) for n in names])


def fit_pairs(pairs: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Weights that maximise the likelihood that each good row outscores its bad partners.

    Every Newton step is one aggregation over all pairs; only its sums reach the driver.
    """
    names = list(FEATURES)
    size = len(names)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    w = np.zeros(size)
    for _ in range(30):  # on a convex loss
        chance = 1 / (1 + F.exp(-F.greatest(F.least(_raw(w, names), F.lit(30.0)), F.lit(-30.0))))
        p = F.col("_p")
        means = pairs.withColumn("_p", chance).agg(
            *[F.avg(F.col(n) * (1 - p)) for n in names], *[F.avg(F.col(names[i]) * F.col(names[j]) * p * (1 - p)) for i, j in upper]).first()
        curve = np.zeros((size, size))
        for (i, j), mean in zip(upper, means[size:]):
            curve[i, j] = curve[j, i] = mean
        step = np.linalg.solve(curve + penalty * np.eye(size), np.array(means[:size]) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> Ranking:
    """Fit a ranking on all labelled documents.

    ``labels`` holds ``key`` and ``label`` (1 good, 0 bad; rows with another
    value take no part).  With no good or no bad document every score is the
    same.
    """
    names = list(FEATURES)
    marked = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label"))
    # Measured before the join, so that no text is shuffled.
    measured = build_ledger(docs, key).select(key, *[F.expr(f).cast("double").alias(n) for n, f in FEATURES.items()])
    rows = store(measured.join(marked, key), "labelled-documents")
    share = rows.agg(F.avg("_label")).first()[0]
    if share in (None, 0, 1):
        return Ranking(dict.fromkeys(FEATURES, 0.0), 0.0, 1.0)
    w = fit_pairs(store(preference_pairs(rows, key), "preference-pairs"))
    raw = rows.select(_raw(w, names).alias("raw"))
    below, spread = raw.agg(F.percentile_approx("raw", float(1 - share), 100_000), F.stddev_pop("raw")).first()
    above = raw.where(F.col("raw") > below).agg(F.min("raw")).first()[0]
    cut = below if above is None else (below + above) / 2
    return Ranking(dict(zip(names, w.tolist())), cut, max(spread / 8, 1e-9))


def score_documents(docs: DataFrame, ranking: Ranking, key: str = "doc_id") -> DataFrame:
    """``key``, score (0 to 1) and predicted (1 from ``CUT_SCORE`` on) of every whole text; a missing text is an empty one."""
    return build_ledger(docs, key).select(key, ranking.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= CUT_SCORE).cast("int"))
