"""Test model fits against dense textbook reference implementations."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from cytoloom.models.fitting import Fit, maximize
from cytoloom.models.two_way import fit_batch_offsets
from cytoloom.plans import regressions
from cytoloom.schema import POPULATIONS
from tests.support import read_complete_samples, make_study, select, to_pandas

lgamma = np.vectorize(math.lgamma)


def assert_local_maximum(log_likelihood, point: np.ndarray, step: float) -> None:
    """Assert that no small step along one axis, or along all axes at once, increases the log-likelihood."""
    for direction in [*np.eye(len(point)), np.ones(len(point))]:
        assert (
            max(log_likelihood(point + sign * step * direction) for sign in (-1, 1))
            <= log_likelihood(point) + 1e-9
        )


def test_odds_ratios_match_reweighted_least_squares(spark, data_dir):
    actual = to_pandas(
        regressions.response_odds_ratios_job(spark, data_dir), "population"
    )
    subjects = select(
        data_dir,
        """SELECT population, subject, response = 'yes' AS y, age, sex = 'M' AS male,
                  sum(count) / sum(total_count) * 100 AS value
           FROM arm_shares WHERE time_from_treatment_start = 0 AND sex IN ('F', 'M') AND age BETWEEN 18 AND 120
           GROUP BY ALL""",
    )
    for population, group in subjects.groupby("population"):
        design = group.assign(one=1)[["one", "value", "age", "male"]].to_numpy(float)
        coefficients = np.zeros(4)
        for _ in range(40):
            probability = 1 / (1 + np.exp(-design @ coefficients))
            covariance = np.linalg.inv(
                design.T * probability * (1 - probability) @ design
            )
            coefficients += covariance @ design.T @ (group["y"] - probability)
        expected = [len(group), math.exp(coefficients[1]), math.sqrt(covariance[1, 1])]
        assert list(actual.loc[population]) == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize(
    "sex_of, b_cells_of, determined",
    [
        (lambda n: "MF"[n // 2 % 2], lambda n: 100, POPULATIONS),
        (lambda n: "M", lambda n: 100, ()),
        (lambda n: "M" if n in (0, 2) else "F", lambda n: 100, ()),
        (lambda n: "MF"[n // 2 % 2], lambda n: 20 * (n % 2), POPULATIONS[1:]),
    ],
    ids=["ordinary", "one sex", "all men respond", "one share separates the arms"],
)
def test_odds_ratios_are_null_without_unique_finite_maximum(
    spark, tmp_path, sex_of, b_cells_of, determined
):
    rng = np.random.default_rng(0)
    samples = [
        {
            "subject": f"u{n}",
            "response": ("yes", "no")[n % 2],
            "sex": sex_of(n),
            "age": int(rng.integers(30, 80)),
            "counts": [b_cells_of(n), *rng.integers(100, 900, 4)],
        }
        for n in range(60)
    ]
    actual = to_pandas(
        regressions.estimate_response_odds_ratios(make_study(spark, tmp_path, samples)),
        "population",
    )
    assert (actual["n_subjects"] == 60).all() and len(actual) == 5
    assert (
        set(actual.dropna().index)
        == set(actual.dropna(thresh=2).index)
        == set(determined)
    )


def test_newton_backtracks_on_overshoot():
    def evaluate_hyperbola(params: np.ndarray) -> Fit:
        height = math.hypot(1, params[0] - 3)
        return Fit(params, -height, (3 - params) / height, np.eye(1) / height**3)

    def evaluate(candidates):
        return {name: evaluate_hyperbola(params) for name, params in candidates.items()}

    fits = maximize(
        evaluate, {"far": np.array([-20.0]), "near": np.array([3.1])}, tolerance=1e-10
    )
    assert [fit.parameters[0] for fit in fits.values()] == pytest.approx([3, 3])


def test_newton_stops_when_rounding_noise_exceeds_tolerance():
    noise = itertools.cycle([1e-8, -1e-8])

    def evaluate(candidates):
        return {
            name: Fit(x, -1 - x @ x / 2, next(noise) - x, np.eye(1))
            for name, x in candidates.items()
        }

    (fit,) = maximize(evaluate, {"noisy": np.ones(1)}, tolerance=1e-10).values()
    assert fit.parameters[0] == pytest.approx(0, abs=1e-7)


def dense_mixed_model(group: pd.DataFrame, variances: np.ndarray):
    design = np.column_stack([np.ones(len(group)), group["response"] == "yes"])
    precision = np.zeros((len(group), len(group)))
    log_determinant = 0.0
    # Invert per subject: NumPy has been seen to hang inverting the full matrix while a Spark session is running.
    for indices in group.groupby("subject").indices.values():
        covariance = max(variances[0], 0) + variances[1] * np.eye(len(indices))
        precision[np.ix_(indices, indices)] = np.linalg.pinv(covariance, hermitian=True)
        log_determinant += np.log(np.linalg.eigvalsh(covariance)).sum()
    coefficient_covariance = np.linalg.inv(design.T @ precision @ design)
    coefficients = coefficient_covariance @ design.T @ precision @ group["percentage"]
    residuals = group["percentage"] - design @ coefficients
    log_likelihood = -(log_determinant + residuals @ precision @ residuals) / 2
    return log_likelihood, [*coefficients, math.sqrt(coefficient_covariance[1, 1])]


def test_random_intercept_fit_maximizes_dense_likelihood(spark, data_dir):
    actual = to_pandas(
        regressions.repeated_measures_model_job(spark, data_dir), "population"
    )
    for population, group in select(data_dir, "FROM arm_shares").groupby("population"):
        row = actual.loc[population]
        variances = row[["subject_variance", "residual_variance"]].to_numpy(float)
        assert (row["n_subjects"], row["n_samples"]) == (
            group["subject"].nunique(),
            len(group),
        )
        assert list(row[["intercept", "effect", "std_error"]]) == pytest.approx(
            dense_mixed_model(group, variances)[1]
        )
        assert_local_maximum(
            lambda params: dense_mixed_model(group, params)[0],
            variances,
            1e-4 * variances[1],
        )


def test_random_intercept_requires_within_subject_variation(spark, tmp_path):
    visits = [
        ("a", "yes", 10),
        ("a", "yes", 30),
        ("b", "yes", 11),
        ("b", "yes", 29),
        ("c", "no", 20),
    ]
    samples = [
        {"subject": subject, "response": arm, "counts": [n, 40 - n, 20, 20, 20]}
        for subject, arm, n in visits
    ]
    actual = to_pandas(
        regressions.fit_repeated_measures_model(make_study(spark, tmp_path, samples)),
        "population",
    )
    assert actual["subject_variance"].to_dict() == {"b_cell": 0, "cd8_t_cell": 0}
    assert list(actual["residual_variance"]) == pytest.approx(
        [(2 * 100 + 2 * 81) / 5] * 2
    )


def dirichlet_multinomial_likelihood(counts: np.ndarray):
    def log_likelihood(log_alphas: np.ndarray) -> float:
        alphas = np.exp(log_alphas)
        per_sample = (lgamma(counts + alphas) - lgamma(alphas)).sum(axis=1) - lgamma(
            counts.sum(axis=1) + alphas.sum()
        )
        return math.fsum(per_sample + math.lgamma(alphas.sum()))

    return log_likelihood


def test_dirichlet_multinomial_fit_maximizes_likelihood(spark, data_dir):
    actual = to_pandas(
        regressions.count_overdispersion_job(spark, data_dir),
        ["response", "population"],
    )
    cohort = read_complete_samples(data_dir).query(
        "condition == 'melanoma' and treatment == 'miraclib'"
    )
    for response in ("yes", "no"):
        counts = cohort.loc[
            (cohort["response"] == response) & (cohort["sample_type"] == "PBMC"),
            list(POPULATIONS),
        ]
        rows = actual.loc[response].loc[list(POPULATIONS)]
        assert (rows["n_samples"] == len(counts)).all()
        assert list(rows["expected_pct"]) == pytest.approx(
            list(100 * rows["alpha"] / rows["alpha"].sum())
        )
        log_likelihood = dirichlet_multinomial_likelihood(counts.to_numpy(float))
        assert_local_maximum(log_likelihood, np.log(rows["alpha"].to_numpy()), 2e-5)


@pytest.mark.parametrize("precision", [0.3, 40.0, 2e5])
def test_dirichlet_multinomial_recovers_true_parameters(spark, tmp_path, precision):
    rng = np.random.default_rng(1)
    alphas = precision * np.array([0.1, 0.25, 0.3, 0.15, 0.2])
    samples = [
        {"subject": "a", "counts": rng.multinomial(400_000, rng.dirichlet(alphas))}
        for _ in range(3000)
    ]
    actual = to_pandas(
        regressions.estimate_count_overdispersion(make_study(spark, tmp_path, samples)),
        "population",
    )
    assert list(actual.loc[list(POPULATIONS), "alpha"]) == pytest.approx(
        alphas, rel=0.15
    )


def test_dirichlet_multinomial_finds_maximum_missed_by_initial_grid(spark, tmp_path):
    panels = np.array([[0, 0, 0, 2, 0], [17, 32, 3, 0, 548]])
    study = make_study(
        spark, tmp_path, [{"subject": "a", "counts": counts} for counts in panels]
    )
    log_alphas = np.log(
        [
            row["alpha"]
            for row in regressions.estimate_count_overdispersion(study).collect()
        ]
    )
    log_likelihood = dirichlet_multinomial_likelihood(panels)
    totals = panels.sum(axis=0)
    assert_local_maximum(log_likelihood, log_alphas, 1e-3)
    assert log_likelihood(log_alphas) > totals @ np.log(totals / totals.sum()) + 1


@pytest.mark.parametrize(
    "panels",
    [
        [[10, 20, 30, 40, 50]],
        [
            [100, 200, 300, 400, 500],
            [101, 199, 300, 400, 500],
            [200, 400, 600, 800, 1000],
        ],
        [[0, 900, 30, 40, 50], [0, 20, 800, 40, 50]],
        (70 * np.eye(5)).tolist(),
    ],
    ids=[
        "one sample",
        "less spread than counting",
        "a population never seen",
        "no sample is mixed",
    ],
)
def test_dirichlet_multinomial_is_null_without_finite_maximum(spark, tmp_path, panels):
    study = make_study(
        spark, tmp_path, [{"subject": "a", "counts": counts} for counts in panels]
    )
    actual = regressions.estimate_count_overdispersion(study).collect()
    assert [tuple(row) for row in actual] == [
        ("yes", name, len(panels), None, None) for name in POPULATIONS
    ]


def dense_batch_offsets(group: pd.DataFrame) -> pd.Series:
    batch_dummies = pd.get_dummies(group["batch"])
    level_dummies = pd.get_dummies(group["level"])
    design = np.hstack([batch_dummies, level_dummies]).astype(float)
    penalty = np.diag([10.0] * batch_dummies.shape[1] + [0.0] * level_dummies.shape[1])
    solution = (
        np.linalg.pinv(design.T @ design + penalty, hermitian=True)
        @ design.T
        @ group["value"]
    )
    return pd.Series(solution[: batch_dummies.shape[1]], batch_dummies.columns)


def test_batch_effects_match_normal_equations(spark, data_dir):
    actual = to_pandas(
        regressions.project_batch_effects_job(spark, data_dir),
        ["population", "project"],
    )
    pdf = select(
        data_dir,
        """SELECT population, project AS batch, condition AS level, percentage AS value FROM shares
           WHERE sheet_position > 0 AND sample_type = 'PBMC' AND project || condition IS NOT NULL""",
    )
    for population, group in pdf.groupby("population"):
        offsets = dense_batch_offsets(group)
        values = group.groupby("batch")["value"]
        expected = np.column_stack(
            [values.size(), values.mean(), offsets, values.mean() - offsets]
        )
        np.testing.assert_allclose(actual.loc[population], expected, atol=1e-7)


def test_batch_offsets_handle_chained_batches_and_all_zero_values(spark):
    rng = np.random.default_rng(4)
    batch = rng.integers(12, size=400)
    pdf = pd.DataFrame(
        {
            "model": "noisy",
            "batch": batch,
            "level": (batch + rng.integers(6, size=400)) // 6,
        }
    )
    pdf = pd.concat(
        [
            pdf.assign(value=batch + rng.normal(20, 3, 400)),
            pdf.assign(model="zero", value=0.0),
        ]
    )
    actual = to_pandas(
        fit_batch_offsets(spark.createDataFrame(pdf), 10.0), ["model", "batch"]
    )
    for model, group in pdf.groupby("model"):
        np.testing.assert_allclose(
            actual.loc[model, "offset"], dense_batch_offsets(group), atol=1e-7
        )
