WITH $recounted
SELECT * EXCLUDE (original_count),
       CASE WHEN original_count IS NULL THEN 'inserted'
            WHEN count != original_count THEN 'updated'
            ELSE 'unchanged' END AS change
FROM recounted
