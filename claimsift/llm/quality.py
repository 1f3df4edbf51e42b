"""Score document quality from text features and site priors, using hierarchical empirical Bayes.

A classifier on text statistics gives each document a likelihood ratio. The document's prior is the
posterior rate of good documents under its path. The path rate is shrunk towards the host rate, and
the host rate towards the corpus rate, each by a beta prior whose strength is estimated from the
between-site variance. Small sites thus stay close to the parent rate, while large sites are
dominated by their own data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.workspace import materialize
from claimsift.functions.columns import named
from claimsift.llm.corpus import select_texts
from claimsift.llm.ordering import seeded_uniform
from claimsift.llm.quality_features import FEATURE_NAMES, with_features
from claimsift.operators.joins import lookup_join, salted_join

MAX_EXAMPLES = 100_000

_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e12


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and first path segment; both are null if the URL cannot be parsed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


@dataclass(frozen=True)
class DocumentClassifier:
    """Logistic regression on ``FEATURE_NAMES``, with the training set's positive-class log odds.

    Each entry of ``terms`` holds a feature's weight and its minimum and maximum training values.
    Features are clipped to that range to avoid overconfidence on out-of-distribution texts.
    """

    terms: Sequence[Sequence[float]]
    intercept: float
    example_odds: float

    @classmethod
    def fit(cls, examples: DataFrame, max_examples: int) -> "DocumentClassifier":
        """Fit by Newton's method on a seeded sample of rows with ``features`` and ``label``."""
        sample_key = seeded_uniform(0, "doc_id", "text_hash")
        fraction = max_examples / max(examples.count(), 1)
        sample = (
            examples.where(sample_key < fraction)
            .orderBy(sample_key)
            .limit(max_examples)
        )
        table = sample.select("features", "label").toArrow()
        labels = table["label"].to_numpy()
        log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        if len(np.unique(labels)) < 2:
            return cls([], log_odds, log_odds)
        features = (
            table["features"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        features = features.reshape(len(labels), len(FEATURE_NAMES))
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 1e-2)
        inputs = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        coefficients = np.zeros(inputs.shape[1])
        penalty = _L2_PENALTY * np.eye(inputs.shape[1])
        for _ in range(_MAX_NEWTON_STEPS):
            probs = (1 + np.tanh(inputs @ coefficients / 2)) / 2
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + penalty
            step = np.linalg.solve(
                hessian, inputs.T @ (labels - probs) - penalty @ coefficients
            )
            coefficients += step
            if np.abs(step).max() < 1e-8:
                break
        weights = coefficients[:-1] / scale
        terms = np.column_stack([weights, features.min(axis=0), features.max(axis=0)])
        return cls(terms.tolist(), float(coefficients[-1] - weights @ mean), log_odds)

    def logit(self, features: Column) -> Column:
        contributions = (
            _clip(features[i], *bounds) * weight
            for i, (weight, *bounds) in enumerate(self.terms)
        )
        return sum(contributions, F.lit(self.intercept))


def _estimate_prior_strength(
    site_stats: DataFrame, level: str, parent_rate: Column
) -> float:
    """Estimate the prior strength (pseudo-count) at this level by the method of moments.

    The covariance of two documents from the same site equals the variance of the true site rates.
    Returns the strength of a beta distribution with that variance and mean ``parent_rate``.
    """
    n, n_good, sum_squares = (
        F.col(f"{level}_{name}") for name in ("n", "good", "squares")
    )
    squared_residuals = sum_squares - 2 * parent_rate * n_good + n * parent_rate**2
    cross_products = (n_good - n * parent_rate) ** 2 - squared_residuals
    between_variance, total_variance = site_stats.agg(
        F.sum(cross_products / n), F.sum((n - 1) * parent_rate * (1 - parent_rate))
    ).first()
    if not total_variance or between_variance <= 0:
        return _MAX_STRENGTH
    return min(max(total_variance / between_variance - 1, _MIN_STRENGTH), _MAX_STRENGTH)


def _smoothed_rate(
    n_good: Column, n: Column, parent_rate: Column, strength: float
) -> Column:
    return (n_good + strength * parent_rate) / (n + strength)


def with_site_priors(beliefs: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to rows with a ``host``, a ``path`` and a ``belief``.

    Each prior is the leave-one-out posterior rate of good documents at that level. Each ``path``
    value must belong to a single host, and neither ``host`` nor ``path`` may be null.
    """
    belief = F.col("belief")
    aggs = {"n": F.count("*"), "good": F.sum(belief), "squares": F.sum(belief**2)}
    path_stats = beliefs.groupBy("host", "path").agg(
        *(expr.alias(f"path_{name}") for name, expr in aggs.items())
    )
    path_stats = materialize(path_stats, "paths")
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(f"path_{name}").alias(f"host_{name}") for name in aggs)
    )
    n_good, n = path_stats.agg(F.sum("path_good"), F.sum("path_n")).first()
    corpus_rate = F.lit(((n_good or 0) + 1) / ((n or 0) + 2))
    host_strength = _estimate_prior_strength(host_stats, "host", corpus_rate)
    site_stats = materialize(
        salted_join(path_stats, host_stats, ["host"], "inner", "path").drop("host"),
        "sites",
    )
    host_good = F.col("host_good")
    host_n = F.col("host_n")
    host_rate = _smoothed_rate(host_good, host_n, corpus_rate, host_strength)
    path_strength = _estimate_prior_strength(site_stats, "path", host_rate)
    host_prior = _smoothed_rate(
        host_good - belief, host_n - 1, corpus_rate, host_strength
    )
    path_good = F.col("path_good")
    path_n = F.col("path_n")
    path_prior = _smoothed_rate(
        path_good - belief, path_n - 1, host_prior, path_strength
    )
    return lookup_join(beliefs, site_stats, ["path"], "inner").select(
        *beliefs.columns, host_prior.alias("host_prior"), path_prior.alias("path_prior")
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_score: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Compute each document's posterior probability of being good and threshold at ``min_score``.

    ``labels`` marks some ids as good (1) or bad (0). The classifier is fitted on at most
    ``max_examples`` of them. Site rates use every document's label, falling back to its predicted
    probability. ``host`` and ``path`` are expressions over ``docs``; see ``parse_site``.
    Returns ``doc_id``, ``text_hash``, ``evidence`` (a log likelihood ratio), ``host_prior``,
    ``path_prior``, ``score`` and ``kept``.

    Returns one row per input row, including duplicate rows and null ids. ``min_score`` is
    inclusive. Null text is treated as empty, and long texts are not truncated. A null host or path
    forms its own group. Null labels are ignored, and multiple labels for one id are averaged. With
    no labels all documents score 0.5; with single-class labels ``evidence`` is zero. Empty input
    returns no rows, and other columns of either table are ignored.
    """
    label = named(label_col).cast("double")
    mean_labels = (
        labels.where(label.between(0, 1))
        .groupBy(named(id_col).cast("long").alias("doc_id"))
        .agg(F.avg(label).alias("label"))
    )
    site_keys = {"host": F.xxhash64(host), "path": F.xxhash64(F.xxhash64(host), path)}
    doc_features = with_features(select_texts(docs, id_col, text_col, **site_keys))
    # Materialize the labels so that AQE can split partitions skewed by null or duplicate ids.
    doc_features = materialize(
        doc_features.join(materialize(mean_labels, "votes"), "doc_id", "left"),
        "features",
    )
    classifier = DocumentClassifier.fit(
        doc_features.where("label is not null"), max_examples
    )
    logit = classifier.logit(F.col("features"))
    beliefs = doc_features.select(
        "doc_id",
        "text_hash",
        *site_keys,
        (logit - classifier.example_odds).alias("evidence"),
        F.coalesce("label", _sigmoid(logit)).alias("belief"),
    )
    prior = _clip(F.col("path_prior"), 1e-12, 1 - 1e-12)
    return (
        with_site_priors(beliefs)
        .withColumn("score", _sigmoid(F.col("evidence") + F.log(prior / (1 - prior))))
        .withColumn("kept", F.col("score") >= min_score)
        .drop(*site_keys, "belief")
    )
