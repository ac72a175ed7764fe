"""Tests for loads, appends and recounts: accepted rows, rejected rows and state after an interruption."""

from pathlib import Path

import pytest
from cytoloom.plans.inventory import constraint_violations
from cytoloom.schema import STORE_TABLES
from cytoloom.sources.store import Store
from tests.support import make_dataframe


def make_sheet_rows_df(spark, *rows: dict):
    return make_dataframe(spark, "sheet_rows", list(rows)).coalesce(1)


def read_quarantine_reasons(store: Store) -> dict[int, str]:
    return dict(store.read("quarantine").select("row_id", "reason").collect())


def get_file_mtimes(folder) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_constraint_violations_are_counted_per_table_and_rule(spark):
    def make_count_row(sample_id, population="b_cell", count=1):
        return {"sample_id": sample_id, "population": population, "count": count}

    subject_by_sample = {"s1": "u1", "s2": "u2", "s3": None}
    tables = {
        "subjects": [{"subject_id": "u1"}, {"subject_id": "u1"}],
        "samples": [
            {"sample_id": sample, "subject_id": subject}
            for sample, subject in subject_by_sample.items()
        ],
        "cell_counts": [
            make_count_row("s1"),
            make_count_row("s1"),
            make_count_row("s1", "nk_cell", None),
            *[make_count_row("s9", "rare")] * 3,
        ],
    }
    violations_df = constraint_violations(
        {name: make_dataframe(spark, name, rows) for name, rows in tables.items()}
    )
    assert sorted(map(tuple, violations_df.collect())) == [
        ("cell_counts", "foreign_key", 3),
        ("cell_counts", "not_null", 1),
        ("cell_counts", "primary_key", 5),
        ("samples", "foreign_key", 1),
        ("samples", "not_null", 1),
        ("samples", "primary_key", 0),
        ("subjects", "not_null", 0),
        ("subjects", "primary_key", 2),
    ]


def test_row_with_multiple_nulls_counts_as_one_violation(spark):
    tables = {name: make_dataframe(spark, name, [{}]) for name in STORE_TABLES}
    assert [
        row["n_rows"]
        for row in constraint_violations(tables).filter("rule = 'not_null'").collect()
    ] == [1, 1, 1]
