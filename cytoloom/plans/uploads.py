"""Ingestion of the CSV sheets that trial sites upload. Each file is accepted or rejected as a whole."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cytoloom.operators.dedupe import first_per_key
from cytoloom.plans.loading import LoadError, is_complete, refuse_if_any
from cytoloom.plans.records import normalize, parse_numbers, trim_labels
from cytoloom.schema import SHEET_COLUMNS
from cytoloom.sources.sheets import Sheets, parse_sheets, spool_sheets
from cytoloom.sources.store import Change, Store
from cytoloom.sources.tables import read_table
from cytoloom.workspace import checkpoint, create_small_dataframe

FILE_KEYS = ("file_id", "file_name")


def compute_file_statuses(records: DataFrame) -> DataFrame:
    """Return each file's ``n_records`` and ``status``: missing_column, bad_value, repeated_sample or loaded.

    ``records`` must have the ``valid`` flag and still include header rows. The first matching status is used.
    """
    per_sample = records.groupBy(*FILE_KEYS, "header_complete", "sample").agg(
        expr("count_if(record_no > 0) AS n"),
        expr("count_if(record_no > 0 AND NOT valid) AS n_invalid"),
    )
    status = """CASE WHEN sum(n) > 0 AND NOT every(header_complete) THEN 'missing_column'
                     WHEN sum(n_invalid) > 0 THEN 'bad_value'
                     WHEN max(n) > 1 THEN 'repeated_sample'
                     ELSE 'loaded' END"""
    return per_sample.groupBy(*FILE_KEYS).agg(
        F.sum("n").alias("n_records"), expr(status).alias("status")
    )


def ingest_files(
    change: Change, raw_records: DataFrame, join_keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Append each file's status to the ``files`` table, and return the cleaned records of the valid files."""
    records = checkpoint(parse_numbers(raw_records))
    files = change.write({"files": compute_file_statuses(records)}, "append")["files"]
    return trim_labels(
        records.filter("record_no > 0").join(
            files.filter("status = 'loaded'"), list(join_keys), "left_semi"
        )
    )


def _ingest_sheets(change: Change, sheets: Sheets) -> DataFrame:
    """Clear the store and run :func:`ingest_files`. Hidden files cannot be read and get the status hidden_name."""
    change.clear()
    records = ingest_files(change, sheets.records())
    if sheets.hidden:
        hidden_files = [(None, name, None, "hidden_name") for name in sheets.hidden]
        change.write(
            {
                "files": create_small_dataframe(
                    change.store.spark,
                    hidden_files,
                    change.read("files").schema.toDDL(),
                )
            },
            "append",
        )
    return records


def rejected_files(files: DataFrame) -> DataFrame:
    """Filter the ``files`` table to sheets that were not loaded."""
    return files.filter("status != 'loaded'")


def load_files_separately(store: Store, sheets: Sheets) -> None:
    """Overwrite the store with one independent load per sheet; every table records each row's source file."""
    with store.change() as change:
        change.clear()
        records = _ingest_sheets(change, sheets)
        change.write(
            normalize(records, order=["record_no"], scope=FILE_KEYS), "replace"
        )


def load_files_together(store: Store, sheets: Sheets, strict: bool = False) -> str:
    """Overwrite the store with all valid sheets as one input. Return "loaded", or "kept" if already up to date.

    Files are ordered by id, then name. The first record of each sample is loaded, and a subject's attributes come
    from its first loaded record. Raises ``LoadError`` if a file is rejected in ``strict`` mode, or if the load
    would replace existing samples with an empty table.
    """
    fingerprint = sheets.fingerprint()
    if is_complete(store) and store.snapshot().notes.get("sheets") == [
        fingerprint,
        strict,
    ]:
        return "kept"
    sort_keys = [*FILE_KEYS, "record_no"]
    with store.change() as change:
        change.clear()
        records = _ingest_sheets(change, sheets)
        if strict:
            rejected_by_status = rejected_files(change.read("files")).groupBy("status")
            violations = rejected_by_status.agg(
                count("*").alias("n_files"), F.min("file_name").alias("example")
            )
            refuse_if_any(violations, "A strict load accepts no faulty sheet")
        deduplicated = checkpoint(
            first_per_key(
                records.drop("valid", "header_complete"), ["sample"], sort_keys
            )
        )
        if (
            is_complete(store)
            and deduplicated.isEmpty()
            and not store.read("samples").isEmpty()
        ):
            raise LoadError(
                f"No sheet has a record that can be loaded, so {store.path} is left as it was."
            )
        change.write(normalize(deduplicated, sort_keys), "replace")
        change.notes["sheets"] = [fingerprint, strict]
    return "loaded"


def build_file_report(store: Store) -> DataFrame:
    """Report each file's status and row count per table after :func:`load_files_separately`."""
    snapshot = store.snapshot()
    count_columns = {
        "subjects": "n_subjects",
        "samples": "n_samples",
        "cell_counts": "n_counts",
    }
    counts = [
        snapshot.read(table).groupBy("file_name").agg(count("*").alias(name))
        for table, name in count_columns.items()
    ]
    report = reduce(
        lambda left, right: left.join(right, "file_name", "left"),
        counts,
        snapshot.read("files"),
    )
    return report.fillna(0, list(count_columns.values())).select(
        *FILE_KEYS, "status", *count_columns.values()
    )


def csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded sheets, regardless of column order, into one table of raw text fields."""
    records = parse_sheets(read_table(spark, data_dir, "sheet_files"))
    return records.filter("record_no > 0").select(
        "file_id", "record_no", *SHEET_COLUMNS
    )


def load_csv_files_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the uploads as CSV files, load each independently, and report its status and row counts."""
    store = Store(spark, output)
    load_files_separately(
        store, spool_sheets(read_table(spark, data_dir, "sheet_files"))
    )
    return build_file_report(store).drop("file_name")
