-- The count table with the latest usable reading of each pair applied.
winners AS (
    FROM count_readings
    WHERE sample_id IN (SELECT sample_id FROM samples) AND population IS NOT NULL AND count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sample_id, population
                               ORDER BY measured_at DESC NULLS LAST, reading_id DESC) = 1
),
recounted AS (
    SELECT sample_id, population, coalesce(winners.count, stored.count) AS count, reading_id,
           stored.count AS original_count
    FROM cell_counts stored FULL JOIN winners USING (sample_id, population)
)
