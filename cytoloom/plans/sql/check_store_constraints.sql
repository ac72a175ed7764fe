SELECT 'subjects' AS table_name, 'primary_key' AS rule, count(*) AS n_rows
    FROM (FROM subjects QUALIFY count(*) OVER (PARTITION BY subject_id) > 1)
UNION ALL SELECT 'samples', 'primary_key', count(*)
    FROM (FROM samples QUALIFY count(*) OVER (PARTITION BY sample_id) > 1)
UNION ALL SELECT 'cell_counts', 'primary_key', count(*)
    FROM (FROM cell_counts QUALIFY count(*) OVER (PARTITION BY sample_id, population) > 1)
UNION ALL SELECT 'subjects', 'not_null', count(*) FROM subjects WHERE subject_id IS NULL
UNION ALL SELECT 'samples', 'not_null', count(*) FROM samples WHERE sample_id || subject_id IS NULL
UNION ALL SELECT 'cell_counts', 'not_null', count(*) FROM cell_counts WHERE sample_id || population || count IS NULL
UNION ALL SELECT 'samples', 'foreign_key', count(subject_id) FROM samples ANTI JOIN subjects USING (subject_id)
UNION ALL SELECT 'cell_counts', 'foreign_key', count(sample_id) FROM cell_counts ANTI JOIN samples USING (sample_id)
