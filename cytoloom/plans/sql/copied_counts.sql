WITH $cleaned_rows, $loaded_rows
SELECT sample, subject, total_count, arg_min(sample, row_id) OVER copies AS first_sample,
       count(*) OVER copies AS n_samples, count(DISTINCT subject) OVER copies AS n_subjects
FROM loaded WHERE total_count >= 1000
WINDOW copies AS (PARTITION BY counts) QUALIFY n_samples > 1
