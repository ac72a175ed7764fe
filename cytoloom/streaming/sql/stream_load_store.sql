WITH $cleaned_rows, $loaded_rows
SELECT sample AS sample_id, subject AS subject_id, sample_type, time_from_treatment_start, project, response,
       len(counts) AS n_counts, total_count
FROM described
