WITH fields AS (
    SELECT row_id, column_name, source_file, raw_value,
           coalesce(regexp_replace(raw_value, $padding, '', 'g'), '') AS text
    FROM sheet_rows UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        subject, sample, age, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte))
)
SELECT * EXCLUDE (text), if(text = '', 'missing', 'not_integer') AS fault
FROM fields
WHERE CASE WHEN column_name IN ('subject', 'sample') THEN raw_value IS NULL
           WHEN text = '' THEN column_name NOT IN ('age', 'time_from_treatment_start')
           ELSE NOT regexp_full_match(text, '[+-]?[0-9]+') OR try_cast(text AS BIGINT) IS NULL END
