"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on labelled tokens. Forward-backward computes each token's marginal probability of being toxic.
Consecutive high-probability tokens form spans, and logistic regression on the aggregated marginals gives the score.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from cytoloom.llm.crf import LinearChainCRF, fit_crf
from cytoloom.llm.frames import stored, sample_training_texts
from cytoloom.llm.optimize import minimize
from cytoloom.llm.toxic_tokens import Tokens, label_tokens
from cytoloom.llm.words import text_slices

_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()})
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "spans": _SPANS_TYPE})

# Prior log-odds that a document is toxic.
_PRIOR_LOG_ODDS = -2.0
_PREFILTER_BITS = 20


class ToxicityModel(NamedTuple):
    """A fitted model: sorted feature ``keys``, the CRF (``field``), and score ``calibration`` coefficients."""

    keys: np.ndarray
    field: LinearChainCRF
    calibration: np.ndarray

    def finding(self, text: Column | str) -> Column:
        """Return a struct column of the document ``score`` and toxic ``spans`` (``start``, ``end``, ``probability``).

        Offsets are zero-based code point positions with an exclusive end. Null or empty text has no spans and
        gets the baseline score for text with no detected toxicity.
        """

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    result
                    for chunk in text_slices(texts)
                    for result in self._find(texts[chunk])
                ],
                _RESULT_TYPE,
            )

        return arrow_udf(predict, from_arrow_type(_RESULT_TYPE))(text)

    def _find(self, texts: pa.Array) -> list[dict]:
        tokens = Tokens(texts)
        marginals = self.field.posterior(
            *_lookup_features(tokens, self.keys), tokens.joined
        ).marginals
        scores = _logistic(
            _PRIOR_LOG_ODDS
            + _calibration_features(tokens, marginals) @ self.calibration
        )
        return [
            {"score": score, "spans": spans}
            for score, spans in zip(scores, _extract_spans(tokens, marginals))
        ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 1000,
    max_bytes: int = 4_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on untruncated texts, sampling at most ``max_documents`` and ``max_bytes`` per class.

    ``labels`` has ``doc_id``, ``toxic`` (0 or 1), and optionally annotated ``spans`` with ``start`` and ``end``.
    Where spans are missing, token labels are inferred from the words and stems that distinguish toxic documents.
    Labels with a null ID or value are ignored, and conflicting labels resolve to toxic. Without any labels, the
    model classifies every text as non-toxic.
    """
    spans = (
        col("spans")
        if "spans" in labels.columns
        else lit(None).cast(from_arrow_type(_SPANS_TYPE))
    )
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = stored(
        doc_labels.agg(
            F.max(col("toxic").cast("boolean")).alias("label"),
            F.max(spans).alias("spans"),
        )
    )
    sample = sample_training_texts(docs, doc_labels, max_documents, max_bytes).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("rank", "ascending")])
    tokens = Tokens(sample["text"].combine_chunks())
    is_toxic = np.array(sample["label"].to_pylist(), bool)

    token_labels = label_tokens(tokens, is_toxic, sample["spans"].to_pylist())
    vocabulary = np.unique(
        np.concatenate([keys[token_labels] for keys in tokens.features()])
    )
    features = _lookup_features(tokens, vocabulary)
    crf = fit_crf(*features, tokens.joined, token_labels)

    # Sampling balances the classes, so reweight to calibrate the score to the original class proportions.
    toxic_rate = doc_labels.agg(avg(col("label").cast("int"))).first()[0] or 0.0
    weights = (
        np.where(is_toxic, toxic_rate, 1 - toxic_rate)
        * len(is_toxic)
        / np.bincount(is_toxic)[is_toxic.astype(int)]
    )
    doc_features = _calibration_features(
        tokens, crf.posterior(*features, tokens.joined).marginals
    )
    return ToxicityModel(vocabulary, crf, _calibrate(doc_features, is_toxic, weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``spans`` for each row, based only on its untruncated ``text``.

    Null and duplicate IDs are allowed, identical texts get the same score, and other columns are ignored.
    Empty input produces empty output.
    """
    return docs.select("doc_id", model.finding("text").alias("finding")).select(
        "doc_id", "finding.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows that score below ``threshold``, preserving all columns."""
    return docs.where(model.finding("text")["score"] < threshold)


def _lookup_features(
    tokens: Tokens, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token indices and the indices of their features in the sorted ``vocabulary``.

    A hash-prefix prefilter avoids most binary searches.
    """
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> (64 - _PREFILTER_BITS)] = True
    token_indices, feature_indices = [], []
    for keys in tokens.features():
        candidates = np.flatnonzero(
            prefilter[(keys >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        positions = np.searchsorted(vocabulary[:-1], keys[candidates])
        is_match = vocabulary[positions] == keys[candidates]
        token_indices.append(candidates[is_match])
        feature_indices.append(positions[is_match])
    return np.concatenate(token_indices), np.concatenate(feature_indices)


def _calibration_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Build per-document features: intercept, maximum marginal, and log-scaled toxic mass (total and per 100 tokens).

    The mass is the sum of squared marginals, so that small probabilities do not accumulate in very long documents.
    """
    max_marginal, mass = np.zeros((2, len(tokens.counts)))
    has_tokens = tokens.counts > 0
    max_marginal[has_tokens] = np.maximum.reduceat(
        marginals, tokens.bounds[:-1][has_tokens]
    )
    mass[has_tokens] = np.add.reduceat(marginals**2, tokens.bounds[:-1][has_tokens])
    density = 100 * mass / np.maximum(tokens.counts, 1)
    return np.column_stack(
        [np.ones_like(max_marginal), max_marginal, np.log1p(mass), np.log1p(density)]
    )


def _extract_spans(tokens: Tokens, marginals: np.ndarray) -> list[list[dict]]:
    toxic_idx = np.flatnonzero(marginals >= 0.5)
    is_span_start = (np.diff(toxic_idx, prepend=-2) > 1) | ~tokens.joined[toxic_idx]
    first_idx = toxic_idx[is_span_start]
    last_idx = toxic_idx[np.roll(is_span_start, -1)]
    max_probs = np.maximum.reduceat(marginals[toxic_idx], np.flatnonzero(is_span_start))
    span_bounds = np.searchsorted(first_idx, tokens.bounds)
    spans = [[] for _ in tokens.counts]
    for doc_idx in np.flatnonzero(np.diff(span_bounds)):
        doc_slice = slice(*span_bounds[doc_idx : doc_idx + 2])
        starts, ends = tokens.offsets(
            doc_idx,
            np.array(
                [tokens.starts[first_idx[doc_slice]], tokens.ends[last_idx[doc_slice]]]
            ),
        )
        spans[doc_idx] = [
            {"start": start, "end": end, "probability": prob}
            for start, end, prob in zip(starts, ends, max_probs[doc_slice])
        ]
    return spans


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with a ridge penalty and return its coefficients."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = _PRIOR_LOG_ODDS + features @ coefficients
        loss = (
            weights @ (np.logaddexp(0, log_odds) - is_toxic * log_odds)
            + coefficients @ coefficients / 2
        )
        return (
            loss,
            (weights * (_logistic(log_odds) - is_toxic)) @ features + coefficients,
        )

    return minimize(objective, np.zeros(features.shape[1]), tolerance=1e-8)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
