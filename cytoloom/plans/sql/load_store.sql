WITH $cleaned_rows, $loaded_rows
SELECT sample AS sample_id, unnest(populations) AS population, unnest(counts) AS count, subject AS subject_id,
       sample_type, time_from_treatment_start, project, condition, age, sex, treatment, response
FROM described
