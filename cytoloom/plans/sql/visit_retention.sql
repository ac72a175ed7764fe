WITH visits AS (
    SELECT treatment, response, subject_id, time_from_treatment_start FROM samples JOIN subjects USING (subject_id)
    WHERE time_from_treatment_start >= 0 AND treatment IS NOT NULL AND response IN ('yes', 'no')
),
days AS (SELECT * EXCLUDE (subject_id), count(DISTINCT subject_id) AS n_sampled FROM visits GROUP BY ALL),
stays AS (SELECT treatment, response, subject_id, max(time_from_treatment_start) AS last_day FROM visits GROUP BY ALL)
SELECT days.*, count(*) FILTER (last_day >= time_from_treatment_start) AS n_followed,
       count(*) FILTER (last_day >= time_from_treatment_start) / count(*) AS retention
FROM days JOIN stays USING (treatment, response) GROUP BY ALL
