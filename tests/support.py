"""Helpers for building small test tables and comparing results with the reference SQL."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from cytoloom.plain_sql import expand_includes
from cytoloom.schema import (
    POPULATIONS,
    SHEET_COLUMNS,
    STORE_TABLES,
    TABLE_SCHEMAS,
    TIME,
)
from cytoloom.sources.store import Store
from cytoloom.study import Study

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

VALID_RECORD = dict(
    zip(
        SHEET_COLUMNS,
        "prj1,u1,melanoma,50,M,miraclib,yes,s1,PBMC,0,1,2,3,4,5".split(","),
    )
)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_dataframe(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(name, rows))


def sheet_row(row_id: int, **fields) -> dict:
    """Build a valid sheet row with a sample ID derived from ``row_id``, then apply ``fields`` as overrides."""
    return {
        "row_id": row_id,
        "source_file": "run.csv",
        **VALID_RECORD,
        "sample": f"s{row_id}",
        **fields,
    }


def make_store_rows(samples: list[dict]) -> dict[str, list[dict]]:
    """Build rows for the three store tables from each sample's ``subject``, ``counts`` and optional overrides."""
    tables = {name: [] for name in STORE_TABLES}
    subjects = {}
    for i, sample in enumerate(samples):
        row = {**VALID_RECORD, "age": 50, TIME: 0, "sample": f"s{i:05d}", **sample}
        row |= {"subject_id": row["subject"], "sample_id": row["sample"]}
        subjects.setdefault(row["subject"], row)
        tables["samples"].append(row)
        for population, count in zip(POPULATIONS, row["counts"]):
            if count is not None:
                tables["cell_counts"].append(
                    {**row, "population": population, "count": int(count)}
                )
    return tables | {"subjects": list(subjects.values())}


def make_study(spark, folder: Path, samples: list[dict]) -> Study:
    return Study.read(spark, write_tables(folder, **make_store_rows(samples)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or Arrow tables have equal columns and rows, ignoring row order and rounding error."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for got, wanted in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert got == wanted or all(
            map(_is_close, got.values(), wanted.values())
        ), f"{got} instead of {wanted}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted


def select(data_dir: str, sql: str) -> pd.DataFrame:
    """Query the store's reference SQL views to get input rows for a brute-force calculation."""
    return run_sql(data_dir, expand_includes(f"WITH $master {sql}")).to_pandas()


def read_complete_samples(data_dir: str) -> pd.DataFrame:
    """Read samples with five non-negative counts and a positive total, left-joined to subjects and indexed by ID."""
    count_exprs = ", ".join(
        f"max(count) FILTER (population = '{name}') AS {name}" for name in POPULATIONS
    )
    sql = f"""SELECT samples.*, subjects.* EXCLUDE (subject_id), subjects.subject_id IS NOT NULL AS has_subject,
                     {count_exprs}
              FROM samples JOIN cell_counts USING (sample_id) LEFT JOIN subjects USING (subject_id) GROUP BY ALL"""
    samples = run_sql(data_dir, sql).to_pandas().set_index("sample_id").sort_index()
    counts = samples[list(POPULATIONS)]
    return samples[(counts >= 0).all(axis=1) & (counts.sum(axis=1) > 0)]


def compute_profiles(samples: pd.DataFrame) -> np.ndarray:
    counts = samples[list(POPULATIONS)].to_numpy(float)
    return counts / counts.sum(axis=1, keepdims=True) * 100


def pairwise_auc(positive_scores, negative_scores) -> float:
    """Compute the AUC by comparing every positive score with every negative score."""
    return (
        np.sign(
            np.subtract.outer(np.asarray(positive_scores), np.asarray(negative_scores))
        ).mean()
        + 1
    ) / 2


def to_pandas(df, index=None) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(index, verify_integrity=True).sort_index() if index else pdf


class InterruptedStore(Store):
    """A store that simulates a job interruption by raising just before it writes the table named by ``at``."""

    def __init__(self, spark, path: str, at: str):
        super().__init__(spark, path)
        self.at = at

    def save(self, df, folder: str) -> None:
        if folder.startswith(f"{self.path}/{self.at}/"):
            raise InterruptedError(f"stopped before {self.at}")
        super().save(df, folder)
