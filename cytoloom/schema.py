"""The sheet format, and the schema and constraints of every table."""

# The cell populations counted in every sheet, in report order.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

TIME = "time_from_treatment_start"
SUBJECT_ATTRIBUTES = ("project", "condition", "age", "sex", "treatment", "response")

# A sheet has one record per sample, with these columns in any order.
SHEET_COLUMNS = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    TIME,
    *POPULATIONS,
)
SHEET_KEY_COLUMNS = ("subject", "sample")
SHEET_LABEL_COLUMNS = (
    "project",
    "condition",
    "sex",
    "treatment",
    "response",
    "sample_type",
)
SHEET_OPTIONAL_INTEGER_COLUMNS = ("age", TIME)

STORE_TABLES = ("subjects", "samples", "cell_counts")

TABLE_SCHEMAS = {
    "subjects": (
        "subject_id string, project string, condition string, age bigint, sex string, "
        "treatment string, response string"
    ),
    "samples": f"sample_id string, subject_id string, sample_type string, {TIME} bigint",
    "cell_counts": "sample_id string, population string, count bigint",
    "sheet_rows": (
        "row_id bigint, source_file string, exported_at timestamp, "
        + ", ".join(f"{name} string" for name in SHEET_COLUMNS)
    ),
    "sheet_files": "file_id bigint, file_name string, content string",
    "count_readings": (
        "reading_id bigint, sample_id string, population string, count bigint, "
        "measured_at timestamp, received_at timestamp"
    ),
    "cohorts": (
        "cohort_id bigint, cohort_name string, condition string, treatment string, "
        "sample_type string, baseline_time bigint"
    ),
}

PRIMARY_KEYS = {
    "subjects": ("subject_id",),
    "samples": ("sample_id",),
    "cell_counts": ("sample_id", "population"),
}
REQUIRED_COLUMNS = {
    "subjects": ("subject_id",),
    "samples": ("sample_id", "subject_id"),
    "cell_counts": ("sample_id", "population", "count"),
}
# Foreign keys: child table -> parent table whose primary key it must reference.
PARENT_TABLES = {"samples": "subjects", "cell_counts": "samples"}
