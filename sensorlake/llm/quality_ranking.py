"""A quality filter that learns to rank documents from preferences (Bradley and Terry 1952).

A text's *strength* is linear in its features, and the probability that one text is preferred to
another is the logistic function of the difference in strength. Labels provide the preference pairs
and calibrate strengths into probabilities of being high quality. The corpus is then filtered at a
quantile of the strengths.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, xxhash64

from sensorlake.llm.quality_features import NUM_FEATURES, extract_text_features
from sensorlake.llm.tables import get_document_texts, join_by_id, deduplicate_by_id
from sensorlake.llm.words import chunks
from sensorlake.session import checkpoint

LOW_QUALITY_THRESHOLD = 0.3

RIDGE_PENALTY = 0.05
MAX_NEWTON_ITERATIONS = 100
QUANTILE_ERROR = 1e-4


@dataclass(frozen=True)
class Ranker:
    """Feature ``weights`` and the linear calibration from strength to the logit of high quality."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0


def fit_to_preferences(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 100_000
) -> Ranker:
    """Fit a ranker on a deterministic sample of up to ``max_pairs`` ``(winner, loser)`` id pairs.

    Pairs with a null or unknown id are ignored. With no pairs, all texts get the same strength.
    """
    pairs = pairs.select("winner", "loser").dropna()
    sample = checkpoint(
        pairs.orderBy(xxhash64(*pairs.columns), *pairs.columns).limit(max_pairs)
    )
    sample_ids = sample.selectExpr("explode(array(winner, loser)) AS doc_id").distinct()
    ids, features = _collect_sample_features(docs, sample_ids)
    pair_ids = np.array([column.to_numpy() for column in sample.toArrow().columns])
    winners, losers = np.searchsorted(
        ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)]
    )
    return Ranker(
        _fit_bradley_terry(features[winners] - features[losers], RIDGE_PENALTY)
    )


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    most_labels: int = 50_000,
    pairs_per_doc: int = 4,
) -> Ranker:
    """Fit a ranker on a deterministic sample of up to ``most_labels`` ``(doc_id, quality)`` rows.

    Texts of quality 1 are preferred to those of quality 0, in ``pairs_per_doc`` pairs per text.
    Other labels, nulls and unknown ids are ignored, and an id with both labels counts as 0. Unless
    both classes are present, all texts get the same score: the smoothed positive label rate.
    """
    labels = labels.select(col("doc_id").cast("long"), "quality").filter(
        "quality IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "semi")
    sample = checkpoint(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(most_labels)
    )
    _, features = _collect_sample_features(docs, sample.select("doc_id"))
    is_positive = sample.toArrow().sort_by("doc_id")["quality"].to_numpy() == 1
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    if not (len(positives) and len(negatives)):
        return Ranker(
            np.zeros(NUM_FEATURES),
            intercept=float(np.log((len(positives) + 1) / (len(negatives) + 1))),
        )

    rng = np.random.default_rng(0)
    num_pairs = pairs_per_doc * max(len(positives), len(negatives))
    winners, losers = (
        rng.permutation(np.resize(idx, num_pairs)) for idx in (positives, negatives)
    )
    differences = features[winners]
    differences -= features[losers]
    weights = _fit_bradley_terry(
        differences, RIDGE_PENALTY * num_pairs / min(len(positives), len(negatives))
    )

    # Platt scaling: targets just inside (0, 1) keep the slope finite when the labels are separable.
    targets = np.where(
        is_positive,
        (len(positives) + 1) / (len(positives) + 2),
        1 / (len(negatives) + 2),
    )
    calibration_inputs = np.column_stack([features @ weights, np.ones(len(features))])
    return Ranker(
        weights,
        *_fit_logistic_regression(calibration_inputs, targets, ridge=1e-6).tolist(),
    )


def score_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Return the full text's ``strength`` and ``score`` (high-quality probability) per ``doc_id``.

    Null text is scored as empty. Rows with a null id are dropped, duplicate ids keep their greatest
    text, and other columns are ignored.
    """
    weights = ranker.weights

    def compute_strengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            strength = (extract_text_features(chunk["text"]) * weights).sum(axis=1)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "strength": strength})

    logit = ranker.slope * col("strength") + ranker.intercept
    scored_df = get_document_texts(docs).mapInArrow(
        compute_strengths, "doc_id long, strength double"
    )
    return scored_df.withColumn("score", 1 / (1 + exp(-logit)))


def classify_quality(
    docs: DataFrame,
    ranker: Ranker,
    quantile: float | None = None,
    score_threshold: float = LOW_QUALITY_THRESHOLD,
) -> DataFrame:
    """Run ``score_quality`` and add ``kept``: whether the strength reaches the exact ``quantile``.

    A fixed quantile would reject good texts in a high-quality corpus, so the default is the
    fraction of texts scoring below ``score_threshold``. Texts tied at the quantile are all kept.
    """
    scored_df = checkpoint(score_quality(docs, ranker))
    count, num_low_quality = scored_df.agg(
        F.count("*"), count_if(col("score") < score_threshold)
    ).first()
    rank = num_low_quality if quantile is None else round(quantile * count)
    return scored_df.withColumn(
        "kept", col("strength") >= _find_strength_at_rank(scored_df, rank, count)
    )


def drop_low_quality(docs: DataFrame, ranker: Ranker, **options) -> DataFrame:
    """Return the documents that ``classify_quality`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    rejected_ids = (
        classify_quality(docs, ranker, **options).filter("NOT kept").select("doc_id")
    )
    return join_by_id(docs, rejected_ids, "doc_id", "anti")


def _collect_sample_features(
    docs: DataFrame, sample_ids: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and the feature matrix of a bounded sample of documents."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            features = extract_text_features(chunk["text"])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "features": list(features)}
            )

    texts = join_by_id(get_document_texts(docs), sample_ids, "doc_id", "semi")
    features_df = texts.mapInArrow(
        extract_features, "doc_id long, features array<double>"
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = table["features"].combine_chunks().flatten().to_numpy()
    return table["doc_id"].to_numpy(), features.reshape(-1, NUM_FEATURES)


def _fit_bradley_terry(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Fit Bradley-Terry weights on winner-minus-loser feature differences."""
    return _fit_logistic_regression(differences, np.ones(len(differences)), ridge)


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimise the L2-regularised logistic loss using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge * weights @ weights / 2

    weights = np.zeros(inputs.shape[1])
    for _ in range(MAX_NEWTON_ITERATIONS):
        probs = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
        gradient = inputs.T @ (probs - targets) + ridge * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9 * (1 + len(inputs)):
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    raise ArithmeticError(
        f"the logistic fit has not settled after {MAX_NEWTON_ITERATIONS} steps"
    )


def _find_strength_at_rank(scored_df: DataFrame, rank: int, count: int) -> float:
    """Find the exact strength at the 0-based ``rank`` by narrowing approximate quantile bounds."""
    while rank < count:
        margin = ceil(2 * QUANTILE_ERROR * count) + 1
        quantiles = [
            max(rank - margin, 0) / count,
            min(rank + 1 + margin, count) / count,
        ]
        low, pivot, high = scored_df.approxQuantile(
            "strength",
            [quantiles[0], (rank + 0.5) / count, quantiles[1]],
            QUANTILE_ERROR,
        )
        strength = col("strength")
        predicates = (
            strength < low,
            strength < pivot,
            strength <= pivot,
            strength <= high,
        )
        num_lt_low, num_lt_pivot, num_le_pivot, num_le_high = scored_df.agg(
            *map(count_if, predicates)
        ).first()
        if rank < num_lt_pivot:
            scored_df = scored_df.filter((strength >= low) & (strength < pivot))
            rank = rank - num_lt_low
            count = num_lt_pivot - num_lt_low
        elif rank >= num_le_pivot:
            scored_df = scored_df.filter((strength > pivot) & (strength <= high))
            rank = rank - num_le_pivot
            count = num_le_high - num_le_pivot
        else:
            return pivot
    return inf
