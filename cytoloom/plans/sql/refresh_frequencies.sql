WITH $recounted
SELECT sample_id AS sample, population, count, sum(count) OVER one_sample::BIGINT AS total_count,
       count / nullif(total_count, 0) * 100 AS percentage,
       original_count / nullif(sum(original_count) OVER one_sample, 0) * 100 AS old_percentage
FROM recounted JOIN samples USING (sample_id) JOIN subjects USING (subject_id)
WINDOW one_sample AS (PARTITION BY sample_id)
QUALIFY bool_or(count IS DISTINCT FROM original_count) OVER one_sample
