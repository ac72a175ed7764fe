"""Parse, validate, deduplicate and normalize raw sheet records into the three tables. Shared by all loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, isnotnull, lit

from cytoloom.functions.fields import clean_text, is_blank, parse_integer
from cytoloom.operators.dedupe import (
    exclude_known_keys,
    first_per_key,
    prefilter_by_keys,
)
from cytoloom.operators.key_filter import KeyFilter
from cytoloom.schema import (
    POPULATIONS,
    SHEET_COLUMNS,
    SHEET_KEY_COLUMNS,
    SHEET_LABEL_COLUMNS,
    SHEET_OPTIONAL_INTEGER_COLUMNS,
    SUBJECT_ATTRIBUTES,
    TIME,
)
from cytoloom.study import unpivot
from cytoloom.workspace import ZSTD_PARQUET_OPTIONS, materialize_lookup_table

_INTEGER_COLUMNS = (*SHEET_OPTIONAL_INTEGER_COLUMNS, *POPULATIONS)


def with_validity(records: DataFrame) -> DataFrame:
    """Add ``valid``: both keys are present, the counts are integers, and age and time are integers or blank."""
    return _with_parsed_integers(records).select(*records.columns, "valid")


def parse_numbers(records: DataFrame, keep_faulty_fields: bool = False) -> DataFrame:
    """Parse age, time and the counts as integers, and add ``valid`` as in :func:`with_validity`.

    With ``keep_faulty_fields``, the raw values of invalid rows are preserved in ``fields``.
    """
    columns = [
        f"_{name} AS {name}" if name in _INTEGER_COLUMNS else name
        for name in records.columns
    ]
    raw_fields = (
        [f"if(valid, null, struct({', '.join(SHEET_COLUMNS)})) AS fields"]
        if keep_faulty_fields
        else []
    )
    return _with_parsed_integers(records).selectExpr(*columns, "valid", *raw_fields)


def materialize_parsed_rows(
    sheet_rows: DataFrame, drop_columns: Sequence[str] = ()
) -> DataFrame:
    """Materialize the parsed rows so that a load can read both accepted and rejected rows without reparsing.

    ``drop_columns`` are validated like all other columns, but not written.
    """
    return materialize_lookup_table(
        parse_numbers(sheet_rows, keep_faulty_fields=True).drop(*drop_columns),
        **ZSTD_PARQUET_OPTIONS,
    )


def trim_labels(records: DataFrame) -> DataFrame:
    """Trim the text attributes and convert blanks to nulls. Key columns are left unchanged.

    Loads run this one stage after :func:`parse_numbers`. In a single stage, codegen would produce a method too
    large for the JVM to compile.
    """
    return records.withColumns(
        {
            name: clean_text(name)
            for name in SHEET_LABEL_COLUMNS
            if name in records.columns
        }
    )


def _with_parsed_integers(records: DataFrame) -> DataFrame:
    """Add ``valid`` and a parsed copy of each integer column, prefixed with an underscore."""
    required_columns = [*SHEET_KEY_COLUMNS, *(f"_{name}" for name in POPULATIONS)]
    is_valid = expr(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))
    for name in SHEET_OPTIONAL_INTEGER_COLUMNS:
        is_valid &= isnotnull(f"_{name}") | is_blank(name)
    return records.withColumns(
        {f"_{name}": parse_integer(name) for name in _INTEGER_COLUMNS}
    ).withColumn("valid", is_valid)


def get_loadable_rows(sheet_rows: DataFrame) -> DataFrame:
    """Parse and clean sheet rows, keeping the valid row with the lowest ``row_id`` for each sample."""
    return deduplicate_valid_rows(parse_numbers(sheet_rows))


def deduplicate_valid_rows(parsed: DataFrame) -> DataFrame:
    """Deduplicate and clean already parsed rows, as in :func:`get_loadable_rows`.

    Spark applies the limit of one row per sample both before and after the shuffle, so a heavily duplicated
    sample does not cause skew. Valid rows are sorted first instead of being filtered beforehand,
    since a filter would be pushed down to the scan and parse every field a second time.
    """
    row_number = F.row_number().over(
        Window.partitionBy("sample").orderBy(desc("valid"), "row_id")
    )
    ranked = parsed.drop("fields").withColumn("place", row_number)
    return trim_labels(ranked.filter("place = 1 AND valid").drop("place", "valid"))


class ParsedBatch:
    """The output of :func:`materialize_parsed_rows`, split so that only potential duplicates are shuffled.

    ``contested`` is a filter, built from the key column alone, for samples that have multiple valid rows or are
    already in ``stored_samples``. ``clear`` holds the cleaned valid rows of all other samples, which are always
    loaded. ``doubtful`` holds the remaining rows (invalid or potential duplicates), parsed but not cleaned.
    """

    def __init__(self, parsed: DataFrame, stored_samples: DataFrame | None = None):
        sample_keys = parsed.filter("valid").selectExpr("sample", "true AS delivered")
        if stored_samples is not None:
            sample_keys = sample_keys.union(
                prefilter_by_keys(stored_samples, parsed, ["sample"]).selectExpr(
                    "sample", "false"
                )
            )
        duplicate_flags = sample_keys.groupBy("sample").agg(
            expr("any(delivered) AND count(*) > 1 AS contested")
        )
        self.contested = KeyFilter(duplicate_flags.filter("contested"), "sample")
        flagged = self.contested.flag(parsed, "contested")
        is_valid_unique = expr("valid AND NOT contested")
        self.clear = trim_labels(
            flagged.filter(is_valid_unique).drop("contested", "valid", "fields")
        )
        self.doubtful = materialize_lookup_table(
            flagged.filter(~is_valid_unique).drop("contested"), **ZSTD_PARQUET_OPTIONS
        )


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid and duplicate rows from :func:`materialize_parsed_rows` as quarantine records.

    Invalid rows need no shuffle, and the duplicate check only joins samples that occur more than once.
    """
    valid_rows = parsed.filter("valid").withColumn(
        "fields", lit(None).cast(parsed.schema["fields"].dataType)
    )
    sample_stats = valid_rows.groupBy("sample").agg(
        F.min("row_id").alias("first_row_id"), count("*").alias("n_rows")
    )
    duplicates = valid_rows.join(
        materialize_lookup_table(sample_stats.filter("n_rows > 1")), "sample"
    ).filter("row_id > first_row_id")
    return to_quarantine_records(parsed.filter("NOT valid")).union(
        to_quarantine_records(duplicates)
    )


def to_quarantine_records(parsed: DataFrame) -> DataFrame:
    """Return each row's source and rejection ``reason``: repeated_sample, or invalid with raw ``fields`` to correct."""
    reason = "if(valid, 'repeated_sample', 'invalid') AS reason"
    return parsed.selectExpr("row_id", "source_file", "sample", reason, "fields")


def deduplicate_subjects(
    rows: DataFrame, order: Sequence[str] = ("row_id",), scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per subject within ``scope``, with the attributes and ``order`` columns of its first cleaned row.

    All attributes come from that one row: later rows neither overwrite them nor fill its nulls.
    """
    subjects = rows.selectExpr(
        *scope, "subject AS subject_id", *SUBJECT_ATTRIBUTES, *order
    )
    return first_per_key(subjects, [*scope, "subject_id"], order)


def normalize(
    rows: DataFrame, order: Sequence[str] = ("row_id",), scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Split cleaned rows, one per sample, into the three tables. Every table includes the ``scope`` columns."""
    return {
        "subjects": deduplicate_subjects(rows, order, scope).drop(*order),
        "samples": rows.selectExpr(
            *scope, "sample AS sample_id", "subject AS subject_id", "sample_type", TIME
        ),
        "cell_counts": unpivot(
            rows.selectExpr(*scope, "sample AS sample_id", *POPULATIONS), "count"
        ),
    }


def build_table_inserts(
    rows: DataFrame, stored_subjects: DataFrame
) -> dict[str, DataFrame]:
    """Build each table's inserts from cleaned rows of new samples with :func:`normalize`, excluding stored subjects."""
    return normalize(rows) | {"subjects": get_new_subjects(rows, stored_subjects)}


def get_new_subjects(rows: DataFrame, stored_subjects: DataFrame) -> DataFrame:
    """Return the subjects that are not stored yet, each with the attributes of its first cleaned row."""
    subject_keys = rows.selectExpr("subject AS subject_id")
    return exclude_known_keys(
        deduplicate_subjects(rows).drop("row_id"),
        stored_subjects,
        ["subject_id"],
        among=subject_keys,
    )
