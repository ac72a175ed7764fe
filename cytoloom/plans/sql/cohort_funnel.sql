WITH $master,
steps AS (
    SELECT unnest(range(1, 7))::INT AS step_no,
           unnest(['measured', 'condition', 'treatment', 'sample_type', 'response', 'baseline']) AS step
),
passed AS (
    SELECT sample, subject,
           list_position([coalesce(met, false) FOR met IN [condition = 'melanoma', treatment = 'miraclib',
               sample_type = 'PBMC', response IN ('yes', 'no'), time_from_treatment_start = 0, false]],
                   false) AS last_step
    FROM measured
)
SELECT step_no, step, count(sample) AS n_samples, count(DISTINCT subject) AS n_subjects,
       coalesce(lag(n_samples) OVER (ORDER BY step_no) - n_samples, 0) AS n_samples_lost
FROM steps LEFT JOIN passed ON step_no <= last_step GROUP BY step_no, step
