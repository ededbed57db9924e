"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document (see ``quality_signals``). Expectation-maximisation
over the vote pattern counts estimates each function's accuracy (Dawid and Skene, 1979), giving each
document a posterior label. These labels train a linear model on hashed features, which generalises to
documents where the functions abstain or disagree. The corpus is read twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeloom.llm.arrays import as_lists, as_matrix, lengths_to_offsets
from codeloom.llm.quality_signals import (
    ABSTAIN,
    BAD,
    GOOD,
    KINDS,
    LABELLING_FUNCTIONS,
    WordForms,
)
from codeloom.llm.texts import (
    doc_id,
    repartition_if_small,
    text_rows,
    text_slices,
    sanitized_text,
)
from codeloom.plans.staging import stage

FEATURE_DIMENSIONS = 512
# Prior accuracy of each labelling function, and the prior's weight in pseudo-votes per class.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
L2_PENALTY = 0.05
_MAX_STEPS, _TOLERANCE = 200, 1e-7
_SAMPLE_KEY_RANGE = 1 << 62


@dataclass(frozen=True)
class LabelModel:
    """Latent class model where class 0 is good documents and each other class is one kind of low-quality text.

    ``alarm_rates[c, n]`` is the probability that labelling function n votes ``BAD`` on class c: its
    accuracy on that class, or its false positive rate for class 0.
    """

    shares: np.ndarray
    alarm_rates: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of votes."""
        rates = self.alarm_rates.T
        log_joint = (
            np.log(self.shares)
            + (votes == BAD) @ np.log(rates)
            + (votes == GOOD) @ np.log(1 - rates)
        )
        return np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))


@dataclass(frozen=True)
class QualityModel:
    """A label model and the hashed-feature weights trained on its posteriors."""

    labellers: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is good, or 0 if it contains no letters."""
        weights = self.weights

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            forms_per_batch = (
                WordForms(batch["text"])
                for batch in text_slices([pa.record_batch({"text": texts})])
            )
            scores = [
                _sigmoid(forms.features(len(weights)) @ weights) * forms.has_letters()
                for forms in forms_per_batch
            ]
            return pa.array(np.concatenate([[], *scores]))

        # Prevent the optimizer from duplicating the UDF call in a filter, which would score each text twice.
        return quality_score.asNondeterministic()(text)


def fit_quality_model(docs: DataFrame, sample_size: int = 10_000) -> QualityModel:
    """Fit the label model on the votes for all rows, and the scorer on at most ``sample_size`` rows.

    Sampling is hash-based, so it is deterministic. Empty input produces a model with zero
    weights, which scores 0.5 for any text that contains letters.
    """

    def compute_votes_and_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            votes = WordForms(batch["text"]).votes()
            is_sampled = batch["key"].to_numpy() < key_limit
            features = WordForms(batch["text"].filter(is_sampled)).features(
                FEATURE_DIMENSIONS
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "votes": as_lists(
                        votes.ravel(),
                        np.arange(len(votes) + 1) * len(LABELLING_FUNCTIONS),
                    ),
                    "features": as_lists(
                        features.ravel(),
                        lengths_to_offsets(is_sampled) * FEATURE_DIMENSIONS,
                    ),
                }
            )

    key_limit = min(
        _SAMPLE_KEY_RANGE, _SAMPLE_KEY_RANGE * sample_size // max(docs.count(), 1)
    )
    keyed_texts = text_rows(docs).selectExpr(
        f"pmod(xxhash64(doc_id, text), {_SAMPLE_KEY_RANGE}) AS key", "text"
    )
    signals = stage(
        keyed_texts.mapInArrow(
            compute_votes_and_features,
            "key bigint, votes array<tinyint>, features array<float>",
        )
    )
    # The collected result is bounded: n labelling functions produce at most 3^n vote patterns.
    pattern_counts = signals.groupBy("votes").count().orderBy("votes").toArrow()
    label_model = fit_label_model(
        _column_to_matrix(pattern_counts["votes"], len(LABELLING_FUNCTIONS)),
        pattern_counts["count"].to_numpy(),
    )
    sample = (
        signals.filter(f"key < {key_limit}").orderBy("key").limit(sample_size).toArrow()
    )
    votes = _column_to_matrix(sample["votes"], len(LABELLING_FUNCTIONS))
    features = _column_to_matrix(sample["features"], FEATURE_DIMENSIONS)
    return QualityModel(
        label_model,
        _fit_logistic_regression(features, label_model.posteriors(votes)[:, 0]),
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, kinds: Sequence[str] = KINDS
) -> LabelModel:
    """Fit the label model by expectation-maximisation over vote patterns weighted by their document ``counts``.

    Each labelling function detects one of the ``kinds`` of low-quality text and votes ``GOOD`` on the others,
    so each kind gets its own class. Documents with at least two ``BAD`` votes are initialised as low quality.
    """
    is_target_class = np.array(
        [
            [kind == target_kind for target_kind in kinds]
            for kind in (None, *dict.fromkeys(kinds))
        ]
    )
    prior_bad_votes = PRIOR_VOTES * np.where(
        is_target_class, PRIOR_ACCURACY, 1 - PRIOR_ACCURACY
    )
    counts = counts * (votes != ABSTAIN).any(axis=1)
    is_bad_vote = votes == BAD
    top_voted_class = (is_bad_vote @ is_target_class.T.astype(int)).argmax(axis=1)
    posteriors = np.eye(len(is_target_class))[
        np.where(is_bad_vote.sum(axis=1) < 2, 0, top_voted_class)
    ]
    for _ in range(_MAX_STEPS):
        expected_counts = posteriors.T * counts
        model = LabelModel(
            (expected_counts.sum(axis=1) + 1) / (counts.sum() + len(is_target_class)),
            (expected_counts @ is_bad_vote + prior_bad_votes)
            / (expected_counts @ (votes != ABSTAIN) + PRIOR_VOTES),
        )
        previous_posteriors = posteriors
        posteriors = model.posteriors(votes)
        if np.abs(posteriors - previous_posteriors).max(initial=0) < _TOLERANCE:
            break
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``kept`` (``score >= threshold``) for each row.

    Texts are never truncated. Texts that are null, empty or contain no letters score 0.
    Duplicate rows and null ids each produce an output row; empty input returns no rows.
    """
    scored = repartition_if_small(docs).select(
        doc_id(), model.score(sanitized_text()).alias("score")
    )
    return scored.withColumn("kept", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` marks as ``kept``, preserving all columns."""
    return repartition_if_small(docs).filter(model.score(sanitized_text()) >= threshold)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels, using Newton's method with step halving.

    Every feature vector has the same sum, so no intercept is needed.
    """
    features, weights = features.astype(np.float64), np.zeros(features.shape[1])

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + L2_PENALTY / 2 * candidate @ candidate
        )

    for _ in range(_MAX_STEPS):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + L2_PENALTY * weights
        scaled_features = (
            features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            scaled_features.T @ scaled_features + L2_PENALTY * np.eye(len(weights)),
            gradient,
        )
        if gradient @ step < _TOLERANCE:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights


def _column_to_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return as_matrix(column.combine_chunks(), width)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
