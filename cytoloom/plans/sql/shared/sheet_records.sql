-- The records of the uploaded sheets, bound by header name.
lines AS (
    SELECT file_id, regexp_replace(unnest(found), '\r$', '') AS line, generate_subscripts(found, 1) AS line_no
    FROM (SELECT file_id, regexp_extract_all(content || chr(10), '((?:[^"\n]|"[^"]*")*)\n', 1) AS found
        FROM sheet_files)
),
split AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
    FROM lines WHERE line != '' OR line_no = 1
),
bound AS (
    SELECT file_id, body.record_no,
           [len(header.fields) + 1 - list_position(list_reverse(header.fields), name) FOR name IN [
               'project', 'subject', 'condition', 'age', 'sex', 'treatment', 'response', 'sample', 'sample_type',
               'time_from_treatment_start', 'b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte']] AS places,
           body.fields
    FROM split body JOIN split header USING (file_id)
    WHERE header.record_no = 0 AND body.record_no > 0
),
records AS (
    SELECT file_id, record_no, f[1] AS project, f[2] AS subject, f[3] AS condition, f[4] AS age, f[5] AS sex,
           f[6] AS treatment, f[7] AS response, f[8] AS sample, f[9] AS sample_type, f[10] AS time_from_treatment_start,
           f[11] AS b_cell, f[12] AS cd8_t_cell, f[13] AS cd4_t_cell, f[14] AS nk_cell, f[15] AS monocyte
    FROM (SELECT *, [fields[place] FOR place IN places] AS f FROM bound)
)
