"""Binary and multinomial logistic regression, fitting many models at once.

Fitting each fold or population separately would take a hundred or more scans of the data. With few
features, Newton's method needs well under ten passes, and all models share each pass.
"""

import math
from collections.abc import Collection, Hashable, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from cytoloom.functions.arrays import to_matrix
from cytoloom.models.fitting import Fit, TrialPoints, maximize, sum_over_batches
from cytoloom.workspace import create_small_dataframe

# The value of `held_out` for the model that was trained on all folds.
NO_FOLD = -1


def fit_logistic(
    df: DataFrame,
    n_features: int,
    n_classes: int,
    training_parts: Mapping[Hashable, Collection[int]],
    ridge: float = 0.0,
    tolerance: float = 1e-10,
) -> dict[Hashable, Fit | None]:
    """Fit one model per entry of ``training_parts``, on the rows whose ``part`` it lists.

    ``df`` must be checkpointed and have ``part``, a zero-based ``label`` and ``features``, including the
    intercept term. The parameters are the flattened weights of classes 1 and up, relative to reference class 0.
    """
    n_params = (n_classes - 1) * n_features
    df, penalty_hessian = df.select("part", "label", "features"), ridge * np.eye(
        n_params
    )

    def evaluate(trials: TrialPoints) -> dict[Hashable, Fit | None]:
        def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
            features = to_matrix(batch["features"], n_features)
            labels = batch["label"].to_numpy()
            masks = (
                np.isin(batch["part"].to_numpy(), list(training_parts[name]))
                for name in trials
            )
            return np.array(
                [
                    _log_likelihood_and_derivatives(
                        features[mask], labels[mask], params
                    )
                    for mask, params in zip(masks, trials.values())
                ]
            )

        fits = {}
        sums = sum_over_batches(
            df, compute_batch_stats, (len(trials), 1 + n_params + n_params * n_params)
        )
        for (name, weights), (log_likelihood, *derivatives) in zip(
            trials.items(), sums
        ):
            gradient = np.array(derivatives[:n_params])
            information = np.reshape(derivatives[n_params:], (n_params, n_params))
            # A likelihood above one half implies perfect separation, so unpenalized weights would diverge.
            is_separated = not ridge and log_likelihood > -math.log(2)
            has_no_rows = log_likelihood == 0
            if is_separated or has_no_rows:
                fits[name] = None
            else:
                penalty_gradient = ridge * weights
                fits[name] = Fit(
                    weights,
                    log_likelihood - penalty_gradient @ weights / 2,
                    gradient - penalty_gradient,
                    information + penalty_hessian,
                )
        return fits

    return maximize(
        evaluate, {name: np.zeros(n_params) for name in training_parts}, tolerance
    )


def _log_likelihood_and_derivatives(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood, gradient and Fisher information of the given rows as one flat array."""
    logits = np.vstack(
        [np.zeros(len(labels)), weights.reshape(-1, features.shape[1]) @ features.T]
    )
    logits -= logits.max(axis=0)
    probabilities = np.exp(logits)
    normalizers = probabilities.sum(axis=0)
    probabilities /= normalizers
    classes = range(1, len(logits))
    log_likelihood = (
        logits[labels, np.arange(len(labels))] - np.log(normalizers)
    ).sum()
    gradient = [((labels == a) - probabilities[a]) @ features for a in classes]
    blocks = {
        (a, b): features.T
        * (probabilities[a] * ((a == b) - probabilities[b]))
        @ features
        for a, b in combinations_with_replacement(classes, 2)
    }
    information = np.block(
        [[blocks[min(a, b), max(a, b)] for b in classes] for a in classes]
    )
    return np.concatenate([[log_likelihood], *gradient, information.ravel()])


def build_examples(
    df: DataFrame,
    unit_col: str,
    label: Column,
    feature_exprs: Sequence[str],
    folds: int,
) -> DataFrame:
    """Add ``label``, ``features`` (an intercept term and the SQL ``feature_exprs``), and the fold as ``part``.

    The fold is a hash of ``unit_col``, so all rows of a unit share a fold and labels do not affect the split.
    """
    return df.withColumns(
        {
            "part": expr(f"int(pmod(xxhash64({unit_col}), {folds}))"),
            "label": label.cast("int"),
            "features": expr(f"array(1D, {', '.join(feature_exprs)})"),
        }
    )


def cross_fit(
    df: DataFrame, n_features: int, n_classes: int, folds: int, ridge: float = 1.0
) -> DataFrame:
    """Fit one model per ``held_out`` fold and one on all folds, and return a table of their ``weights``.

    ``df`` is the output of :func:`build_examples`.
    """
    training_folds = {
        held_out: set(range(folds)) - {held_out}
        for held_out in (NO_FOLD, *range(folds))
    }
    fits = fit_logistic(
        df.filter("label IS NOT NULL"),
        n_features,
        n_classes,
        training_folds,
        ridge,
        tolerance=1e-3,
    )
    # Round so that the floating-point summation order across tasks does not affect the scores.
    models = [
        (held_out, fit.parameters.round(9))
        for held_out, fit in sorted(fits.items())
        if fit
    ]
    return create_small_dataframe(
        df.sparkSession, models, "held_out int, weights array<double>"
    )


def predict(
    df: DataFrame,
    models_df: DataFrame,
    held_out: Column,
    n_features: int,
    n_classes: int,
) -> DataFrame:
    """Add class probabilities as ``chances``, using the :func:`cross_fit` model that ``held_out`` selects per row."""
    logit_exprs = ["0D"] + [
        " + ".join(
            f"features[{index}] * weights[{start + index}]"
            for index in range(n_features)
        )
        for start in range(0, (n_classes - 1) * n_features, n_features)
    ]
    probability_exprs = [
        "1 / ("
        + " + ".join(
            f"exp(logits[{other}] - logits[{target}])" for other in range(n_classes)
        )
        + ")"
        for target in range(n_classes)
    ]
    return (
        df.withColumn("held_out", held_out)
        # The table has only one model per fold, so it is safe to broadcast.
        .join(broadcast(models_df), "held_out", "left")
        .withColumn("logits", expr(f"array({', '.join(logit_exprs)})"))
        .selectExpr(*df.columns, f"array({', '.join(probability_exprs)}) AS chances")
    )
