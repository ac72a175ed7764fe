WITH $cleaned_rows, $loaded_rows,
added AS (FROM loaded WHERE sample NOT IN (SELECT sample_id FROM samples UNION SELECT sample_id FROM cell_counts)),
all_subjects AS (
    SELECT subject_id, project, response FROM subjects
    UNION ALL
    SELECT subject, project, response FROM added WHERE subject NOT IN (SELECT subject_id FROM subjects)
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY row_id) = 1
),
all_samples AS (
    SELECT samples.*, 'stored' AS origin, count(count) AS n_counts, sum(count)::BIGINT AS total_count
    FROM samples LEFT JOIN cell_counts USING (sample_id) GROUP BY ALL
    UNION ALL SELECT sample, subject, sample_type, time_from_treatment_start, 'added', 5, total_count FROM added
)
SELECT sample_id, subject_id, sample_type, time_from_treatment_start, origin, project, response, n_counts, total_count
FROM all_samples LEFT JOIN all_subjects USING (subject_id)
