WITH readings AS (SELECT DISTINCT * FROM count_readings),
broken AS (
    SELECT 'null_sample_id' AS rule, * FROM readings WHERE sample_id IS NULL
    UNION ALL SELECT 'null_population', * FROM readings WHERE population IS NULL
    UNION ALL SELECT 'null_count', * FROM readings WHERE count IS NULL
    UNION ALL SELECT 'unknown_sample', * FROM readings ANTI JOIN samples USING (sample_id) WHERE sample_id IS NOT NULL
    UNION ALL SELECT 'stored_key', * FROM readings SEMI JOIN cell_counts USING (sample_id, population)
    UNION ALL SELECT 'repeated_key', * FROM readings WHERE sample_id || population IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY sample_id, population ORDER BY reading_id) > 1
)
SELECT reading_id, rule, sample_id, population FROM broken
