WITH $file_statuses
SELECT file_id, sample, total_count, unnest(populations) AS population, unnest(counts) AS count,
       unnest(counts) / nullif(total_count, 0) * 100 AS percentage
FROM accepted
