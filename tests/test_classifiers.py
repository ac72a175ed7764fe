"""Tests for classifier held-out accuracy, calibration and label leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from cytoloom.plans import classifiers
from cytoloom.schema import TIME
from cytoloom.sources.store import Store
from cytoloom.study import Study
from tests.support import (
    read_complete_samples,
    make_study,
    compute_profiles,
    pairwise_auc,
    to_pandas,
)


def test_response_model_is_calibrated_and_comparable_to_best_single_population(
    spark, trial_dir, tmp_path
):
    predictions = to_pandas(
        classifiers.response_classifier_job(spark, trial_dir, str(tmp_path)), "subject"
    )
    samples = read_complete_samples(trial_dir).query(
        f"condition == 'melanoma' and sample_type == 'PBMC' and {TIME} == 0"
    )
    samples = samples[samples["treatment"] == "miraclib"]
    profiles = (
        pd.DataFrame(compute_profiles(samples))
        .groupby(samples["subject_id"].to_numpy())
        .mean()
    )
    is_positive, is_negative = (
        predictions["response"] == response for response in ("yes", "no")
    )
    auc = pairwise_auc(
        predictions.loc[is_positive, "probability"],
        predictions.loc[is_negative, "probability"],
    )
    best_single_auc = max(
        0.5
        + abs(
            pairwise_auc(profiles.loc[is_positive, col], profiles.loc[is_negative, col])
            - 0.5
        )
        for col in profiles
    )

    assert (
        list(predictions.index) == list(profiles.index)
        and predictions["probability"].between(0, 1).all()
    )
    assert auc >= best_single_auc - 0.05
    assert predictions.loc[
        is_positive | is_negative, "probability"
    ].mean() == pytest.approx(
        is_positive.sum() / (is_positive | is_negative).sum(), abs=0.03
    )
    store = Store(spark, tmp_path)
    assert store.read("held_out_auc").first()["auc"] == pytest.approx(auc)
    assert sorted(
        row["held_out"] for row in store.read("response_model").collect()
    ) == list(range(-1, 10))


def test_response_label_does_not_leak_into_same_subject_prediction(spark, awkward_dir):
    study = Study.read(spark, awkward_dir)
    before = to_pandas(classifiers.response_classifier(study, Store(spark)), "subject")
    subject_id = before.index[before["response"] == "yes"][0]
    response = when(F.col("subject_id") == subject_id, "no").otherwise(
        F.col("response")
    )
    relabelled_study = Study(
        study.subjects.withColumn("response", response),
        study.samples,
        study.cell_counts,
    )
    after = to_pandas(
        classifiers.response_classifier(relabelled_study, Store(spark)), "subject"
    )

    changed = before["probability"] != after["probability"]
    assert before["probability"].notna().all()
    assert (
        not changed[subject_id]
        and changed[~before["response"].isin(["yes", "no"])].all()
    )


def test_subjects_get_null_probability_when_no_labels_exist(spark, tmp_path):
    study = make_study(
        spark,
        tmp_path,
        [{"subject": "a", "response": None, "age": None, "counts": [1, 2, 3, 4, 5]}],
    )
    assert [
        tuple(row)
        for row in classifiers.response_classifier(study, Store(spark)).collect()
    ] == [("a", None, None)]


def test_sample_type_model_beats_majority_class_baseline_and_is_calibrated(
    spark, trial_dir, tmp_path
):
    predictions = to_pandas(
        classifiers.sample_type_classifier_job(spark, trial_dir, str(tmp_path)),
        "sample",
    )
    labelled = predictions[predictions["sample_type"].isin(classifiers.SAMPLE_TYPES)]
    accuracy = (labelled["predicted_type"] == labelled["sample_type"]).mean()

    assert list(predictions.index) == list(read_complete_samples(trial_dir).index)
    assert (
        predictions["predicted_type"].isin(classifiers.SAMPLE_TYPES).all()
        and predictions["confidence"].between(0.25, 1).all()
    )
    assert accuracy > labelled["sample_type"].value_counts(normalize=True).max()
    assert labelled["confidence"].mean() == pytest.approx(accuracy, abs=0.05)
    confusion_matrix = to_pandas(
        Store(spark, tmp_path).read("confusion_matrix"),
        ["sample_type", "predicted_type"],
    )
    assert (
        confusion_matrix["count"].to_dict()
        == labelled.groupby(["sample_type", "predicted_type"]).size().to_dict()
    )


def test_sample_type_labels_do_not_leak_into_same_subject_predictions(
    spark, awkward_dir
):
    study = Study.read(spark, awkward_dir)
    label = expr(
        "if(subject_id = 'u7' AND sample_type = 'PBMC', 'marrow', sample_type)"
    )
    relabelled_df = study.samples.withColumn("sample_type", label)
    before, after = (
        to_pandas(
            classifiers.sample_type_classifier(
                samples_df, study.cell_counts, Store(spark)
            ),
            "sample",
        )["confidence"]
        for samples_df in (study.samples, relabelled_df)
    )
    subject_mask = read_complete_samples(awkward_dir)["subject_id"] == "u7"
    assert (
        subject_mask.sum() > 50
        and before[subject_mask].equals(after[subject_mask])
        and not np.allclose(before[~subject_mask], after[~subject_mask])
    )
