"""Inventory and constraint checks for the three store tables, also used for post-load validation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cytoloom.operators.constraints import (
    find_orphaned_keys,
    count_constraint_violations,
)
from cytoloom.schema import (
    PARENT_TABLES,
    POPULATIONS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    STORE_TABLES,
)
from cytoloom.study import Study


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each of the three tables."""
    counts = [
        tables[name].selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name in STORE_TABLES
    ]
    return reduce(DataFrame.union, counts)


def build_table_check_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the :func:`constraint_violations` counts plus each table's row count under the rule ``rows``."""
    checks = []
    for name in STORE_TABLES:
        table = tables[name]
        table_name_expr = f"'{name}' AS table_name"
        expected_values = POPULATIONS if name == "cell_counts" else ()
        stack_expr = "stack(3, 'rows', n_rows, 'primary_key', primary_key, 'not_null', not_null) AS (rule, n_rows)"
        checks.append(
            count_constraint_violations(
                table, PRIMARY_KEYS[name], REQUIRED_COLUMNS[name], expected_values
            ).selectExpr(table_name_expr, stack_expr)
        )
        if parent := PARENT_TABLES.get(name):
            orphans = find_orphaned_keys(table, tables[parent], PRIMARY_KEYS[parent])
            checks.append(
                orphans.selectExpr(
                    table_name_expr, "'foreign_key'", "coalesce(sum(n_rows), 0)"
                )
            )
    return reduce(DataFrame.union, checks)


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each constraint type in each of the three tables."""
    return build_table_check_report(tables).filter("rule != 'rows'")


def sample_inventory(study: Study) -> DataFrame:
    """List every sample with its subject's project and response, and the number and sum of its cell counts."""
    sample_totals = study.cell_counts.groupBy("sample_id").agg(
        expr("count(*) AS n"), expr("try_sum(count) total_count")
    )
    return (
        study.samples.join(study.subjects, "subject_id", "left")
        .join(sample_totals, "sample_id", "left")
        .selectExpr(
            *study.samples.columns,
            "project",
            "response",
            "coalesce(n, 0) AS n_counts",
            "total_count",
        )
    )


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the three stored tables."""
    return count_table_rows(Study.read(spark, data_dir).tables())


def check_store_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate a primary key, foreign key or not-null constraint."""
    return constraint_violations(Study.read(spark, data_dir).tables())
