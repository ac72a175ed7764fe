SELECT project, subject_id AS subject, condition, age, sex, treatment, response, sample_id AS sample, sample_type,
       time_from_treatment_start,
       max(count) FILTER (population = 'b_cell') AS b_cell,
       max(count) FILTER (population = 'cd8_t_cell') AS cd8_t_cell,
       max(count) FILTER (population = 'cd4_t_cell') AS cd4_t_cell,
       max(count) FILTER (population = 'nk_cell') AS nk_cell,
       max(count) FILTER (population = 'monocyte') AS monocyte
FROM samples JOIN subjects USING (subject_id) LEFT JOIN cell_counts USING (sample_id)
GROUP BY ALL
