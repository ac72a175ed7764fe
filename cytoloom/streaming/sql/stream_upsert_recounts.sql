WITH $recounted
FROM recounted WHERE reading_id IS NOT NULL
