$sheet_records,
raw AS (
    SELECT [file_id, record_no] AS row_id, file_id AS source_file, NULL AS exported_at, * EXCLUDE (file_id, record_no)
    FROM records
),
$clean,
statuses AS (
    SELECT file_id,
           CASE WHEN file_id IN (SELECT file_id FROM bound WHERE list_count(places) < 15) THEN 'missing_column'
                WHEN NOT bool_and(valid) THEN 'bad_value'
                WHEN count(sample) > count(DISTINCT sample) THEN 'repeated_sample'
                ELSE 'loaded' END AS status
    FROM sheet_files LEFT JOIN cleaned ON source_file = file_id
    GROUP BY file_id
),
accepted AS (FROM cleaned JOIN statuses ON source_file = file_id WHERE status = 'loaded')
