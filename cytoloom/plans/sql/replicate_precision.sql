WITH $master,
visits AS (
    SELECT sample_type, population, subject, time_from_treatment_start, count(*) AS n,
           var_pop(percentage) * count(*) AS squares
    FROM shares WHERE sheet_position > 0 AND sample_type IS NOT NULL AND time_from_treatment_start IS NOT NULL
    GROUP BY ALL HAVING n > 1
)
SELECT sample_type, population, count(*) AS n_visits, sum(n)::BIGINT AS n_samples,
       sqrt(sum(squares) / (n_samples - n_visits)) AS within_sd, 1.96 * sqrt(2) * within_sd AS repeatability
FROM visits GROUP BY sample_type, population
