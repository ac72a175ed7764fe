WITH $cleaned_rows, $loaded_rows
SELECT source_file, count(*) AS n_rows, count(*) FILTER (kept) AS n_loaded, count(*) FILTER (NOT valid) AS n_invalid,
       count(*) FILTER (valid AND NOT kept) AS n_repeated
FROM (SELECT *, row_id IN (SELECT row_id FROM loaded) AS kept FROM cleaned)
GROUP BY source_file
