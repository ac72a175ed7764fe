WITH $cleaned_rows, $loaded_rows,
fields AS (
    SELECT sample, row_id, unnest(['subject', 'sample_type', 'time_from_treatment_start'] || populations) AS field,
           unnest([subject_id, s.sample_type, s.time_from_treatment_start::VARCHAR]) AS stored_label,
           unnest([subject, l.sample_type, l.time_from_treatment_start::VARCHAR] || counts::VARCHAR[]) AS sheet_value
    FROM loaded l JOIN samples s ON sample = sample_id
)
SELECT sample, field, row_id,
       if(field IN ('subject', 'sample_type', 'time_from_treatment_start'), stored_label,
           count::VARCHAR) AS stored_value,
       sheet_value
FROM fields LEFT JOIN cell_counts ON sample = sample_id AND field = population
WHERE stored_value IS DISTINCT FROM sheet_value
