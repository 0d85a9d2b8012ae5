"""Rank documents by quality with a Bradley-Terry model, and filter them at a quantile cutoff.

Under the model, text ``a`` is preferred to text ``b`` with probability
``sigmoid(strength(a) - strength(b))``. A strength is a sum of piecewise linear functions, one per
text feature, so fitting is a logistic regression on the differences within preference pairs.
A document's score depends only on its text.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelmend.llm.arrays import from_list_array
from panelmend.llm.cluster import map_texts, stored, select_texts
from panelmend.llm.text_features import FEATURES, measure

# The score of a document exactly at the cutoff. Documents with this score or more are accepted.
ACCEPT_THRESHOLD = 0.7

# Maximum number of preference pairs to fit on; only these are collected to the driver.
MAX_PAIRS = 20_000

_PAIRING_ROUNDS = 8
_KNOT_QUANTILES = (0, 0.1, 0.3, 0.5, 0.7, 0.9, 1)
_RIDGE_PENALTY = 1e-3
_MAX_NEWTON_STEPS = 50

# Bin width of the histogram used to find the cutoff. Strengths are bounded, so its size is too.
_STRENGTH_STEP = 0.01


@dataclass(frozen=True)
class QualityModel:
    """One piecewise linear function per feature, given by ``knots`` and the ``rises`` between them.

    Each function is constant outside its knots.
    """

    knots: list[list[float]]
    rises: list[list[float]]
    cut: float = -math.inf

    @classmethod
    def fit(
        cls, features_df: DataFrame, pairs: DataFrame, *, max_pairs: int = MAX_PAIRS
    ) -> "QualityModel":
        """Fit on ``pairs`` of ``winner`` and ``loser`` ids, sampled down to ``max_pairs``.

        Pairs with a null or unknown id are ignored. If none remain, all strengths are 0.
        """
        sample = pairs.select("winner", "loser").orderBy(xxhash64("winner", "loser"))
        sample = sample.limit(max_pairs).dropna().toArrow()
        ids = np.column_stack([sample["winner"], sample["loser"]])
        sampled_ids = features_df.sparkSession.createDataFrame(sample)
        sampled_ids = sampled_ids.select(
            explode(array("winner", "loser")).alias("doc_id")
        )
        matched = features_df.join(broadcast(sampled_ids), "doc_id", "semi").groupBy(
            "doc_id"
        )
        matched = (
            matched.agg(F.min("features").alias("features")).toArrow().sort_by("doc_id")
        )
        pair_indices = np.searchsorted(
            matched["doc_id"], ids[np.isin(ids, matched["doc_id"]).all(axis=1)]
        )
        if not len(pair_indices):
            return cls([], [])
        features = (
            from_list_array(matched["features"])[0]
            .reshape(-1, len(FEATURES))
            .T.astype(float)
        )
        knots = [np.unique(np.quantile(values, _KNOT_QUANTILES)) for values in features]
        ramps = np.hstack(
            [
                ((values[:, None] - feature_knots[:-1]) / np.diff(feature_knots)).clip(
                    0, 1
                )
                for values, feature_knots in zip(features, knots)
            ]
        )
        rises = _fit_logistic_weights(
            ramps[pair_indices[:, 0]] - ramps[pair_indices[:, 1]]
        )
        rises_by_feature = np.split(rises, np.cumsum([len(k) - 1 for k in knots])[:-1])
        return cls([k.tolist() for k in knots], [r.tolist() for r in rises_by_feature])

    def rejecting(
        self, features_df: DataFrame, reject_rate: Column | float
    ) -> "QualityModel":
        """Return a copy with its cutoff at a quantile of the strengths in ``features_df``.

        ``reject_rate`` is the fraction to reject, or a column whose mean is that fraction. The
        cutoff lies midway between the highest rejected and the lowest accepted strength; ties are
        never split.
        """
        strength_bin = floor(self.strength() / _STRENGTH_STEP)
        histogram = features_df.groupBy(strength_bin).agg(
            count("*"), F.sum(lit(reject_rate).cast("double"))
        )
        bins, counts, target_rejects = (
            np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
        )
        cutoff_index = np.abs(
            np.cumsum([0, *counts[:-1]]) - target_rejects.sum()
        ).argmin()
        if not cutoff_index:
            return replace(self, cut=-math.inf)
        midpoint = (bins[cutoff_index - 1] + 1 + bins[cutoff_index]) / 2
        return replace(self, cut=float(midpoint * _STRENGTH_STEP))

    def strength(self) -> Column:
        """Compute the Bradley-Terry strength from the ``features`` column, in log odds."""
        ramp_template = "{rise!r}D * least(greatest((features[{at}] - {low!r}D) / {width!r}D, 0), 1)"
        feature_exprs = [
            " + ".join(
                ramp_template.format(rise=rise, at=index, low=low, width=high - low)
                for low, high, rise in zip(knots, knots[1:], rises)
            )
            for index, (knots, rises) in enumerate(zip(self.knots, self.rises))
        ]
        return sum(map(expr, filter(None, feature_exprs)), lit(0.0))

    def score(self) -> Column:
        """Map the strength to a score from 0 to 1. Null texts and texts without words score 0."""
        odds = (
            exp(self.cut - self.strength()) * (1 - ACCEPT_THRESHOLD) / ACCEPT_THRESHOLD
        )
        has_words = col("features")[FEATURES.index("log_words")] > 0
        return when(has_words, 1 / (1 + odds)).otherwise(0.0)

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score at least ``ACCEPT_THRESHOLD``, unchanged, without a shuffle."""
        with_features = docs.select(
            struct("*").alias("doc"), _features_column().alias("features")
        )
        return with_features.where(self.score() >= ACCEPT_THRESHOLD).select("doc.*")


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` per row, materialized so that texts are read only once."""
    return stored(
        select_texts(docs).select("doc_id", _features_column().alias("features")),
        "features",
    )


def sample_training_pairs(
    labels: DataFrame, *, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Sample up to ``max_pairs`` pairs, each with a winner of ``quality`` 1 and a loser of 0.

    Documents are hashed into buckets over several rounds, and each bucket picks one document of
    each class. This yields random pairs without enumerating all possible ones.
    """
    is_good = col("quality") == 1
    is_bad = col("quality") == 0
    minority_count = min(labels.agg(count_if(is_good), count_if(is_bad)).first())
    n_buckets = max(min(minority_count, max_pairs // _PAIRING_ROUNDS), 1)
    pairing_round = explode(sequence(lit(1), lit(min(_PAIRING_ROUNDS, max_pairs))))
    doc_hash = xxhash64("doc_id", "pairing")
    return (
        labels.select("doc_id", "quality", pairing_round.alias("pairing"))
        .dropna()
        .groupBy("pairing", pmod(doc_hash, lit(n_buckets)))
        .agg(
            min_by("doc_id", when(is_good, doc_hash)).alias("winner"),
            min_by("doc_id", when(is_bad, doc_hash)).alias("loser"),
        )
        .select("winner", "loser")
        .dropna()
    )


def fit_from_labels(
    features_df: DataFrame, labels: DataFrame, *, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit on pairs sampled from ``labels``, and set the cutoff to reject the fraction labelled bad.

    The cutoff quantile is taken over all labelled documents, not only the sampled ones. Labels that
    are null, neither 0 nor 1, or in conflict with another row are ignored. Unless both classes are
    present, the model accepts every text that has words.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = stored(valid_labels.where(col("quality").isin(0, 1)), "labels")
    pairs = sample_training_pairs(valid_labels, max_pairs=max_pairs)
    model = QualityModel.fit(features_df, pairs, max_pairs=max_pairs)
    return model.rejecting(features_df.join(valid_labels, "doc_id"), 1 - col("quality"))


def _features_column() -> Column:
    return map_texts(
        coalesce(col("text").cast("string"), lit("")), measure, "array<float>"
    )


def _fit_logistic_weights(differences: np.ndarray) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-differences @ w))`` plus an L2 penalty, by Newton's method."""
    n_pairs, n_weights = differences.shape
    weights = np.zeros(n_weights)
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _RIDGE_PENALTY * weights - error_prob @ differences / n_pairs
        hessian = (
            (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(n_weights), gradient)
        weights -= step
        if np.abs(step).max(initial=0) < 1e-8:
            break
    return weights
