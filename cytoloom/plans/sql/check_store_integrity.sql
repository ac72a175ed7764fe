SELECT 'subject_without_samples' AS finding, subject_id AS id FROM subjects ANTI JOIN samples USING (subject_id)
UNION SELECT 'sample_without_subject', sample_id FROM samples ANTI JOIN subjects USING (subject_id)
UNION SELECT 'sample_without_counts', sample_id FROM samples ANTI JOIN cell_counts USING (sample_id)
UNION SELECT 'counts_without_sample', sample_id FROM cell_counts ANTI JOIN samples USING (sample_id)
UNION SELECT 'missing_population', sample_id FROM cell_counts GROUP BY sample_id
      HAVING NOT list_has_all(list(population), ['b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'])
UNION SELECT 'negative_count', sample_id FROM cell_counts WHERE count < 0
UNION SELECT 'zero_total', sample_id FROM cell_counts GROUP BY sample_id HAVING sum(count) = 0
