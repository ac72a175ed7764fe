WITH $cleaned_rows, $loaded_rows,
baseline AS (FROM loaded_cohort WHERE time_from_treatment_start = 0)
$baseline_sections
