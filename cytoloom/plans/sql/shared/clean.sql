-- The rows of `raw` with labels trimmed, numbers parsed, and the flag `valid`.
trimmed AS (
    SELECT row_id, source_file, exported_at, subject, sample,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (row_id, source_file, exported_at, subject, sample)),
                                 $padding, '', 'g'), '')
    FROM raw
),
parsed AS (
    SELECT *, [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT) END
               FOR field IN [b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte,
                             age, time_from_treatment_start]] AS numbers
    FROM trimmed
),
cleaned AS (
    SELECT row_id, source_file, exported_at, subject, sample, project, condition, sex, treatment, response, sample_type,
           subject IS NOT NULL AND sample IS NOT NULL AND list_count(numbers[1:5]) = 5
               AND (parsed.age IS NULL OR numbers[6] IS NOT NULL)
               AND (parsed.time_from_treatment_start IS NULL OR numbers[7] IS NOT NULL) AS valid,
           numbers[6] AS age, numbers[7] AS time_from_treatment_start,
           ['b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'] AS populations,
           numbers[1:5] AS counts, try_cast(list_sum(numbers[1:5]) AS BIGINT) AS total_count
    FROM parsed
)
