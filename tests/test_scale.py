"""Test query plan properties that determine scalability on a cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import expr
from cytoloom.plans import audits, inventory, longitudinal
from cytoloom.plans.records import (
    get_loadable_rows,
    parse_numbers,
    materialize_parsed_rows,
    get_rejected_rows,
)
from cytoloom.session import changed_settings
from cytoloom.sources.tables import read_table
from cytoloom.study import Study

# Simulate large inputs: disable automatic broadcast joins and treat a few kilobytes as a large partition.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_query_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def hot_study(spark, trial_dir) -> Study:
    """A skewed study in which a third of the samples belong to one subject."""
    study = Study.read(spark, trial_dir)
    skewed_id = expr("if(pmod(hash(sample_id), 3) = 0, 'CTRL-01', subject_id)")
    return Study(
        study.subjects,
        study.samples.withColumn("subject_id", skewed_id).repartition(8),
        study.cell_counts,
    )


def test_study_joins_have_no_redundant_shuffles(spark, trial_dir):
    with changed_settings(spark, LARGE_SCALE_SETTINGS):
        for view in (Study.master, Study.measured_samples):
            assert (
                get_query_plan(view(Study.read(spark, trial_dir)), "simple").count(
                    "Exchange"
                )
                == 4
            )


@pytest.mark.parametrize(
    "analysis",
    [
        longitudinal.change_from_baseline,
        audits.store_findings,
        inventory.sample_inventory,
    ],
)
def test_hot_subject_key_triggers_skew_join(spark, hot_study, analysis):
    with changed_settings(spark, LARGE_SCALE_SETTINGS):
        df = analysis(hot_study)
        df.collect()
        assert "skew=true" in get_query_plan(df)


def test_rejected_rows_plan_avoids_reparsing_and_row_id_join(spark, trial_dir):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            get_rejected_rows(
                materialize_parsed_rows(read_table(spark, trial_dir, "sheet_rows"))
            ),
            "simple",
        )
    assert re.findall(r"Join \[(\w+)", plan) == ["sample"] and "try_cast" not in plan


def test_samples_are_deduplicated_before_shuffle(spark, trial_dir):
    plan = get_query_plan(
        get_loadable_rows(read_table(spark, trial_dir, "sheet_rows")), "simple"
    )
    assert plan.count("Exchange") == 1 and re.search(
        "Exchange.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_field_parsing_codegen_stays_below_jit_method_size_limit(spark, trial_dir):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = read_table(spark, trial_dir, "sheet_rows")
        code = get_query_plan(get_loadable_rows(df), "codegen") + get_query_plan(
            parse_numbers(df, True), "codegen"
        )
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
