WITH $file_statuses
SELECT file_id, statuses.status, count(DISTINCT subject) AS n_subjects, count(sample) AS n_samples,
       5 * count(sample) AS n_counts
FROM statuses LEFT JOIN accepted USING (file_id) GROUP BY ALL
