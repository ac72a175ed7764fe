WITH $cleaned_rows
SELECT *, NULL::BIGINT AS first_row_id FROM subjects
UNION ALL
SELECT subject, project, condition, age, sex, treatment, response, row_id
FROM cleaned WHERE valid AND subject NOT IN (SELECT subject_id FROM subjects)
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY row_id) = 1
