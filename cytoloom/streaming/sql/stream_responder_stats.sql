WITH $cleaned_rows, $loaded_rows, $loaded_observations, $mann_whitney
SELECT * EXCLUDE (method) FROM comparison
