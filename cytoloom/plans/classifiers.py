"""Classifiers for response and sample type from cell composition. Labelled subjects are always scored out of fold."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, get, lit, nullifzero, nvl2, when

from cytoloom.cohort import (
    BLOOD,
    STUDY_COHORT,
    Cohort,
    has_known_response,
    is_responder,
)
from cytoloom.functions.composition import additive_log_ratios, is_complete, profile
from cytoloom.functions.numeric import ordinal_position
from cytoloom.models import logistic
from cytoloom.operators.rank_tests import delong_auc
from cytoloom.plans.profiles import get_complete_samples
from cytoloom.schema import POPULATIONS
from cytoloom.sources.store import Store
from cytoloom.sources.tables import read_tables
from cytoloom.study import Study
from cytoloom.workspace import checkpoint

log = logging.getLogger(__name__)

SAMPLE_TYPES = (BLOOD, "WB", "tumor", "marrow")

# Features are centred and scaled with fixed constants, so scaling does not depend on the data. A missing
# or implausible age is zeroed out and flagged by an indicator feature.
RESPONSE_FEATURES = (
    *(f"({name}_pct - 20) / 10" for name in POPULATIONS),
    "if(age BETWEEN 1 AND 120, (age - 60) / 15, 0D)",
    "if(age BETWEEN 1 AND 120, 0D, 1D)",
    "CASE sex WHEN 'M' THEN 0.5D WHEN 'F' THEN -0.5D ELSE 0D END",
)
TYPE_FEATURES = tuple(f"ratios[{index}]" for index in range(len(POPULATIONS) - 1))


def response_classifier(
    study: Study, store: Store, cohort: Cohort = STUDY_COHORT, folds: int = 10
) -> DataFrame:
    """Predict each baseline subject's ``probability`` of response using ridge logistic regression.

    Publishes ``response_model``, ``response_scores`` and ``held_out_auc`` to the store. The model table has one
    row per fold, used to score that fold's labelled subjects, plus one trained on all labelled subjects, used to
    score the unlabelled ones. Scoring uses the model table as read back from the store.
    """
    baseline = study.measured_samples().filter(
        cohort.matches() & cohort.at_baseline() & is_complete()
    )
    mean_shares = [
        expr(f"avg(shares[{index}]) AS {name}_pct")
        for index, name in enumerate(POPULATIONS)
    ]
    subjects = (
        baseline.withColumn("shares", profile())
        .groupBy("subject", "response", "age", "sex")
        .agg(*mean_shares)
    )
    subjects = logistic.build_examples(
        subjects,
        "subject",
        when(has_known_response(), is_responder()),
        RESPONSE_FEATURES,
        folds,
    )
    subjects = checkpoint(
        subjects.select("subject", "response", "part", "label", "features")
    )

    model_dims = {"n_features": len(RESPONSE_FEATURES) + 1, "n_classes": 2}
    models = store.publish(
        response_model=logistic.cross_fit(subjects, folds=folds, **model_dims)
    )["response_model"]
    predictions = logistic.predict(
        subjects, models, nvl2("label", "part", lit(logistic.NO_FOLD)), **model_dims
    )
    scores = predictions.selectExpr("subject", "response", "chances[1] AS probability")
    scores = store.publish(response_scores=scores)["response_scores"]

    labelled = scores.filter(has_known_response()).withColumn("model", lit("response"))
    auc = store.publish(
        held_out_auc=delong_auc(labelled, ["model"], "probability", is_responder())
    )["held_out_auc"]
    log.info("Held-out AUC of the response model: %s", auc.first())
    return scores


def sample_type_classifier(
    samples: DataFrame, cell_counts: DataFrame, store: Store, folds: int = 5
) -> DataFrame:
    """Predict each complete sample's type and its probability using multinomial regression on log-ratios.

    Folds are grouped by subject. Samples with a missing or non-standard label are scored but not used for training.
    Publishes ``sample_type_model``, ``sample_type_scores`` and the held-out ``confusion_matrix`` to the store.
    """
    examples = get_complete_samples(samples, cell_counts).withColumn(
        "ratios", additive_log_ratios()
    )
    label = nullifzero(ordinal_position("sample_type", SAMPLE_TYPES)) - 1
    examples = logistic.build_examples(examples, "subject", label, TYPE_FEATURES, folds)
    examples = checkpoint(
        examples.select("sample", "sample_type", "part", "label", "features")
    )

    model_dims = {"n_features": len(TYPE_FEATURES) + 1, "n_classes": len(SAMPLE_TYPES)}
    models = logistic.cross_fit(examples, folds=folds, **model_dims)
    # Score unlabelled samples out of fold too, since the same subject may also have labelled samples.
    predictions = logistic.predict(
        examples, models, col("part"), **model_dims
    ).withColumn("confidence", array_max("chances"))
    predicted_type = get(
        lit(list(SAMPLE_TYPES)), expr("int(array_position(chances, confidence)) - 1")
    )
    scores = predictions.select(
        "sample", "sample_type", predicted_type.alias("predicted_type"), "confidence"
    )
    scores = store.publish(sample_type_model=models, sample_type_scores=scores)[
        "sample_type_scores"
    ]

    confusion = (
        scores.filter(col("sample_type").isin(*SAMPLE_TYPES))
        .groupBy("sample_type", "predicted_type")
        .count()
    )
    confusion = store.publish(confusion_matrix=confusion)["confusion_matrix"]
    log.info("Held-out confusion of sample types: %s", confusion.collect())
    return scores


def response_classifier_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Predict each subject's response from baseline populations, age and sex, and save the model."""
    return response_classifier(
        Study.read(spark, data_dir), Store(spark, output), cohort
    )


def sample_type_classifier_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict sample types from composition to fill in missing labels and identify mislabelled samples."""
    return sample_type_classifier(
        *read_tables(spark, data_dir, "samples", "cell_counts"), Store(spark, output)
    )
