WITH $cleaned_rows, $loaded_rows,
stated AS (
    SELECT *, first_value(value) OVER (PARTITION BY subject, attribute ORDER BY row_id) AS kept_value
    FROM (SELECT subject, row_id, unnest(['project', 'condition', 'age', 'sex', 'treatment', 'response']) AS attribute,
                 unnest([project, condition, age::VARCHAR, sex, treatment, response]) AS value FROM loaded)
)
SELECT subject, attribute, kept_value, count(DISTINCT [value]) AS n_values, count(*) AS n_rows,
       count(*) FILTER (value IS DISTINCT FROM kept_value) AS n_overridden,
       min(row_id) FILTER (value IS DISTINCT FROM kept_value) AS first_conflict_row_id
FROM stated GROUP BY ALL HAVING n_values > 1
