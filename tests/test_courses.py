"""Test trajectory classes and imputation on simulated trials with known ground truth."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cytoloom.functions.arrays import from_matrix
from cytoloom.models import course_mixture
from cytoloom.models.imputation import fit_visit_model
from cytoloom.plans import courses
from cytoloom.schema import POPULATIONS, TIME
from cytoloom.session import changed_settings
from cytoloom.workspace import checkpoint
from tests.support import (
    assert_same_rows,
    read_complete_samples,
    make_study,
    pairwise_auc,
    to_pandas,
)


def counts_from_logits(logits: np.ndarray) -> np.ndarray:
    return np.rint(50_000 * np.exp(logits) / np.exp(logits).sum(axis=-1, keepdims=True))


def test_recovers_true_classes_with_irregular_visits_and_varying_baselines(
    spark, tmp_path
):
    rng, samples = np.random.default_rng(0), []
    true_classes = rng.choice(3, 600, p=[0.5, 0.3, 0.2])
    early_change = np.array(
        [[0, 0, 0, 0, 0], [0, 0.8, 0, 0, -0.8], [-0.8, 0, 0, 0.8, 0]]
    )
    for subject_idx, class_idx in enumerate(true_classes):
        baseline = rng.normal(0, 0.7, 5)
        for day in [
            0,
            *rng.choice(np.arange(6, 90), rng.integers(1, 5), replace=False),
        ]:
            logits = (
                baseline
                + early_change[class_idx] * min(day, 14) / 14
                + rng.normal(0, 0.08, 5)
            )
            samples.append(
                {
                    "subject": f"u{subject_idx:03d}",
                    TIME: int(day),
                    "counts": counts_from_logits(logits),
                }
            )
    samples += [{"subject": "came once", "counts": [5, 5, 5, 5, 5]}] * 2

    assignments_df, curves_df = courses.trajectory_classes(
        make_study(spark, tmp_path, samples)
    )
    assert (
        to_pandas(assignments_df, "subject")["class_no"] == true_classes + 1
    ).mean() > 0.98
    fold_changes = to_pandas(curves_df, ["class_no", TIME, "population"])["fold_change"]
    for class_idx, day in np.ndindex(3, 2):
        actual = fold_changes.loc[class_idx + 1, courses.COURSE_KNOTS[day]][
            list(POPULATIONS)
        ]
        np.testing.assert_allclose(np.log(actual), early_change[class_idx], atol=0.06)


def test_outlier_samples_do_not_form_separate_class(spark, tmp_path):
    rng, samples = np.random.default_rng(3), []
    for subject_idx, week in np.ndindex(400, 4):
        logits = rng.normal(0, 0.08, 5) + [
            0,
            0,
            0.5 * (subject_idx < 150) * min(week, 2) / 2,
            0,
            0,
        ]
        logits[0] -= 7 * (subject_idx % 40 == 0 and week == 2)
        samples.append(
            {
                "subject": f"u{subject_idx:03d}",
                TIME: 7 * week,
                "counts": counts_from_logits(logits),
            }
        )
    assignments_df, _ = courses.trajectory_classes(
        make_study(spark, tmp_path, samples), n_classes=2
    )
    assert (
        to_pandas(assignments_df, "subject")["class_no"]
        == np.where(np.arange(400) < 150, 2, 1)
    ).mean() > 0.95


def make_overlapping_units(
    n_units: int,
) -> tuple[pa.Table, course_mixture.CourseMixture]:
    """Return four-visit scatter matrices and the true mixture for three classes that overlap within the noise."""
    rng = np.random.default_rng(5)
    class_weights = np.array([0.5, 0.3, 0.2])
    slopes = np.array([[[0.0, 0.0]], [[0.6, 0.1]], [[0.1, -0.7]]])
    times = np.linspace(0, 1, 4)[:, None]
    noise = rng.normal(0, 0.2, (n_units, 4, 2)) / np.sqrt(
        rng.chisquare(8, (n_units, 1, 1)) / 8
    )
    outcomes = times @ slopes[rng.choice(3, n_units, p=class_weights)] + noise
    points = np.concatenate([np.broadcast_to(times, (n_units, 4, 1)), outcomes], axis=2)
    points -= points.mean(axis=1, keepdims=True)
    units = pa.table(
        {
            "n": np.full(n_units, 4),
            "scatter": from_matrix((points.mT @ points).reshape(n_units, -1)),
        }
    )
    return units, course_mixture.CourseMixture(class_weights, slopes, 0.04 * np.eye(2))


def test_fit_reaches_full_batch_em_likelihood_with_overlapping_classes(spark):
    units, reference_model = make_overlapping_units(32_000)
    for _ in range(300):
        reference_model = reference_model.refitted(reference_model.expected_sums(units))
    model = course_mixture.fit_course_mixture(
        checkpoint(spark.createDataFrame(units).coalesce(4)), 1, 2, 3
    )
    likelihood, reference_likelihood = (
        mixture.expected_sums(units)[:, 2].sum() for mixture in (model, reference_model)
    )
    assert likelihood > reference_likelihood - 0.1
    np.testing.assert_allclose(model.shares, reference_model.shares, atol=0.005)


def test_course_mixture_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(course_mixture, "_MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        course_mixture.fit_course_mixture(
            spark.createDataFrame(make_overlapping_units(100)[0]).coalesce(1), 1, 2, 3
        )


def test_subjects_with_multiple_visit_days_are_classified_deterministically(
    spark, data_dir
):
    result_df = courses.trajectory_classes_job(spark, data_dir)
    samples = read_complete_samples(data_dir).query(
        f"condition == 'melanoma' and sample_type == 'PBMC' and {TIME} >= 0"
    )
    day_counts = (
        samples[samples["treatment"] == "miraclib"]
        .groupby("subject_id")[TIME]
        .nunique()
    )
    assignments = to_pandas(result_df, "subject")
    assert list(assignments.index) == list(day_counts.index[day_counts > 1])
    assert (
        assignments["class_no"].between(1, 3).all()
        and assignments["probability"].between(1 / 3, 1).all()
    )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(courses.trajectory_classes_job(spark, data_dir), result_df)


def test_visit_model_is_unbiased_when_dropout_depends_on_first_visit(spark):
    rng, n_units = np.random.default_rng(1), 8000
    arm = rng.integers(2, size=n_units)
    means = np.array([[[0, 0], [1, 0], [2, 0]], [[0, 1], [0, 2], [0, 3]]])
    values = (
        means[arm]
        + rng.normal(0, [1.0, 0.5], (n_units, 2))[:, None]
        + rng.normal(0, 0.3, (n_units, 3, 2))
    )
    values[values[:, 0, 0] > 0.3, 2] = np.nan
    units_df = spark.createDataFrame(
        pa.table({"arm": arm, "course": from_matrix(values.reshape(n_units, -1))})
    )

    model = fit_visit_model(units_df, n_visits=3, n_outcomes=2)
    assert np.nanmean(values[arm == 0, 2, 0]) < 1.5
    np.testing.assert_allclose(model.means, means, atol=0.05)
    np.testing.assert_allclose(model.between, np.diag([1.0, 0.25]), atol=0.05)
    np.testing.assert_allclose(model.within, 0.09 * np.eye(2), atol=0.005)


def test_imputation_corrects_dropout_bias(spark, tmp_path):
    """B cells increase in all subjects, but non-responders drop out more often. Only CD8 cells differ by response."""
    rng = np.random.default_rng(2)
    n_subjects = 800
    days = np.array(courses.VISIT_DAYS)
    is_responder = np.arange(n_subjects) % 2 == 0
    logits = rng.normal(0, 0.25, (n_subjects, 1, 5)) + rng.normal(
        0, 0.1, (n_subjects, len(days), 5)
    )
    logits[:, :, 0] += 1.5 * days / 84
    logits[is_responder, :, 1] += 0.6 * days / 84
    counts = counts_from_logits(logits)
    visit_counts = np.where(
        rng.random(n_subjects) < np.where(is_responder, 0.3, 0.85), 2, len(days)
    )
    samples = [
        {
            "subject": f"u{subject_idx}",
            "response": "yes" if is_responder[subject_idx] else "no",
            TIME: int(days[visit]) + subject_idx % 3,
            "counts": counts[subject_idx, visit],
        }
        for subject_idx in range(n_subjects)
        for visit in range(visit_counts[subject_idx])
    ]
    result = to_pandas(
        courses.impute_missed_visits(make_study(spark, tmp_path, samples)),
        ["scenario", "population"],
    )
    complete_profiles = (counts / counts.sum(axis=2, keepdims=True)).mean(axis=1)
    true_auc = pd.Series(
        [
            pairwise_auc(fractions[is_responder], fractions[~is_responder])
            for fractions in complete_profiles.T
        ],
        POPULATIONS,
    )

    auc = result["auc"]
    assert auc["observed", "b_cell"] > true_auc["b_cell"] + 0.15
    assert list(auc["missing_at_random"][true_auc.index]) == pytest.approx(
        list(true_auc), abs=0.025
    )
    assert (
        auc["dropouts_as_non_responders", "cd8_t_cell"]
        < auc["missing_at_random", "cd8_t_cell"] - 0.02
    )
    assert (result.loc["observed", "missing_information"] == 0).all()
    assert (
        result.loc["missing_at_random", "missing_information"].between(0.001, 0.5).all()
    )
    assert (result[["n_responders", "n_non_responders"]] == n_subjects / 2).all(
        axis=None
    )


def test_imputation_is_deterministic_on_edge_case_tables(spark, awkward_dir):
    result_df = courses.impute_missed_visits_job(spark, awkward_dir)
    rows = to_pandas(result_df)
    assert (
        len(rows) == 15 and rows["auc"].between(rows["ci_low"], rows["ci_high"]).all()
    )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(
            courses.impute_missed_visits_job(spark, awkward_dir), result_df
        )
