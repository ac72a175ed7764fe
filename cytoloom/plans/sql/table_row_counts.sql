SELECT 'subjects' AS table_name, count(*) AS n_rows FROM subjects
UNION ALL SELECT 'samples', count(*) FROM samples
UNION ALL SELECT 'cell_counts', count(*) FROM cell_counts
