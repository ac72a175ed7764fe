WITH $file_statuses
FROM (
    WITH cleaned AS (FROM accepted), $loaded_rows, $loaded_observations, $mann_whitney
    SELECT * EXCLUDE (method) FROM comparison
)
