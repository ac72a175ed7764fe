"""Test statistics on a small synthetic study against textbook definitions, using pair counts and enumeration."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from cytoloom.catalog import get_jobs
from cytoloom.schema import POPULATIONS, TIME
from tests.support import pairwise_auc, make_store_rows, to_pandas, write_tables


@pytest.fixture(scope="module")
def samples() -> pd.DataFrame:
    """36 subjects, each with one baseline and two day-7 samples. Each sample has 64 cells to force tied percentages."""
    rng, rows = np.random.default_rng(0), []
    for index, day in product(range(36), (0, 7, 7)):
        counts = rng.multinomial(64, [0.2 + day / 100, 0.2, 0.2, 0.2, 0.2 - day / 100])
        treatment = "miraclib" if index < 24 else ["placebo", "none"][index % 2]
        subject = {
            "subject": f"u{index}",
            "project": f"p{index % 6}",
            "treatment": treatment,
        }
        attributes = {
            "response": "yes" if index % 5 < 2 else "no",
            "sex": "FM"[index % 4 == 0],
        }
        rows.append(
            {
                **subject,
                **attributes,
                TIME: day,
                "counts": counts,
                **dict(zip(POPULATIONS, counts / 64 * 100)),
            }
        )
    return pd.DataFrame(rows)


@pytest.fixture(scope="module")
def cohort(samples) -> pd.DataFrame:
    return samples[samples["treatment"] == "miraclib"]


@pytest.fixture(scope="module")
def result(spark, samples, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("study"), **make_store_rows(samples.to_dict("records"))
    )

    def run_job(job_name: str, condition: str = "population = 'b_cell'") -> pd.Series:
        return to_pandas(
            get_jobs()[job_name](spark, data_dir).where(condition)
        ).squeeze(axis=0)

    return run_job


def split_by_arm(pdf: pd.DataFrame) -> list[np.ndarray]:
    return [
        pdf.loc[pdf["response"] == arm, "b_cell"].to_numpy() for arm in ("yes", "no")
    ]


def approx_two_sided_p_value(z: float):
    return pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=5e-5)


def test_kruskal_wallis_applies_standard_tie_correction(result, samples):
    followup = samples[samples[TIME] > 0]
    n = len(followup)
    ranks = followup["b_cell"].rank().groupby(followup["treatment"])
    ties = followup["b_cell"].value_counts()
    h = 12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.size()).sum() - 3 * (n + 1)
    h /= 1 - (ties**3 - ties).sum() / (n**3 - n)
    actual = result("treatment_comparison")
    assert actual["h_statistic"] == pytest.approx(h) and actual[
        "p_value"
    ] == pytest.approx(math.exp(-h / 2), abs=5e-5)


def test_signed_rank_uses_exact_null_distribution_moments(result, cohort):
    values = cohort[cohort["response"] == "yes"].pivot_table("b_cell", "subject", TIME)
    changes = (values[7] - values[0])[lambda change: change != 0]
    ranks = changes.abs().rank().to_numpy()
    null_dist = np.array(list(product([0, 1], repeat=len(ranks)))) @ ranks
    w_plus = ranks[changes > 0].sum()
    actual = result("paired_change_test", "population = 'b_cell' AND response = 'yes'")
    assert (actual["n_pairs"], actual["w_plus"], actual["median_change"]) == (
        len(ranks),
        w_plus,
        changes.median(),
    )
    assert actual["p_value"] == approx_two_sided_p_value(
        (w_plus - null_dist.mean()) / null_dist.std()
    )


def test_auc_standard_error_matches_two_sample_jackknife(result, cohort):
    responders, non_responders = split_by_arm(cohort)
    jackknife_yes = [
        pairwise_auc(np.delete(responders, i), non_responders)
        for i in range(len(responders))
    ]
    jackknife_no = [
        pairwise_auc(responders, np.delete(non_responders, i))
        for i in range(len(non_responders))
    ]
    std_error = math.sqrt(
        sum(
            (len(estimates) - 1) * np.var(estimates)
            for estimates in (jackknife_yes, jackknife_no)
        )
    )
    auc = pairwise_auc(responders, non_responders)
    actual = result("responder_effect_size")
    assert list(actual[["auc", "std_error", "ci_low"]]) == pytest.approx(
        [auc, std_error, auc - 1.96 * std_error]
    )


def test_selected_cutoff_maximizes_youden_index(result, cohort):
    yes, no = split_by_arm(cohort[cohort[TIME] == 0])
    rates = {
        (cutoff, "high"): [np.mean(yes >= cutoff), np.mean(no < cutoff)]
        for cutoff in [*yes, *no]
    }
    rates |= {
        (cutoff, "low"): [np.mean(yes < cutoff), np.mean(no >= cutoff)]
        for cutoff in [*yes, *no]
    }
    actual = result("response_cutoffs")
    selected_rates = rates[actual["cutoff"], actual["direction"]]
    assert list(actual[["sensitivity", "specificity"]]) == pytest.approx(selected_rates)
    assert sum(selected_rates) == pytest.approx(max(map(sum, rates.values())))


def test_spearman_correlations_match_pandas(result, cohort):
    expected = cohort.loc[cohort["response"] == "no", list(POPULATIONS)].corr(
        "spearman"
    )
    actual = result("population_correlations", "response = 'no'")
    pairs = zip(actual["population_a"], actual["population_b"])
    assert len(actual) == 10 and list(actual["rho"]) == pytest.approx(
        [expected.loc[pair] for pair in pairs]
    )


def test_wilson_interval_inverts_score_test(result):
    actual = result("response_rates", "project = 'p0' AND treatment = 'miraclib'")
    # The group contains subjects 0, 6, 12 and 18, of which 0 and 6 are responders.
    assert list(actual[["n_assessed", "n_responders", "response_rate"]]) == [4, 2, 0.5]
    z_scores = [
        (0.5 - bound) / math.sqrt(bound * (1 - bound) / 4)
        for bound in actual[["ci_low", "ci_high"]]
    ]
    assert z_scores == pytest.approx([1.96, -1.96])


def test_leave_one_project_out_matches_pairwise_auc(result, cohort):
    actual = result("leave_one_project_out")
    expected = [
        pairwise_auc(*split_by_arm(cohort[cohort["project"] != project]))
        for project in actual["project"]
    ]
    assert len(actual) == 6 and list(actual["auc_without"]) == pytest.approx(expected)


def test_replicate_precision_matches_paired_differences(result, samples):
    differences = (
        samples[samples[TIME] == 7].groupby("subject")["b_cell"].diff().dropna()
    )
    rms_difference = math.sqrt((differences**2).mean())
    actual = result("replicate_precision")
    expected = [36, rms_difference / math.sqrt(2), 1.96 * rms_difference]
    assert list(actual[["n_visits", "within_sd", "repeatability"]]) == pytest.approx(
        expected
    )
