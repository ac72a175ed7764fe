WITH $master,
schedule AS (SELECT unnest([0, 7, 14, 28, 56, 84])::BIGINT AS visit_day),
timed AS (
    SELECT subject, sample_type, sample, time_from_treatment_start AS time,
           map(list(population), list(percentage)) AS pct
    FROM shares WHERE sample_type IS NOT NULL AND time IS NOT NULL GROUP BY ALL
),
assigned AS (
    FROM timed JOIN schedule ON (time > 0) = (visit_day > 0)
    QUALIFY row_number() OVER (PARTITION BY sample ORDER BY abs(time::HUGEINT - visit_day), visit_day) = 1
),
visits AS (
    SELECT *, count(*) OVER visit AS n FROM assigned WINDOW visit AS (PARTITION BY subject, sample_type, visit_day)
    QUALIFY row_number() OVER (visit ORDER BY abs(time::HUGEINT - visit_day), time, sample) = 1
),
series AS (SELECT subject, sample_type, max(visit_day) AS last_day FROM visits GROUP BY ALL)
SELECT subject, sample_type, visit_day,
       CASE WHEN time = visit_day THEN 'on_schedule' WHEN n > 0 THEN 'off_schedule'
            WHEN visit_day < last_day THEN 'missed' ELSE 'ended' END AS status,
       coalesce(n, 0) AS n_samples, sample, time AS time_from_treatment_start,
       pct['b_cell'] AS b_cell_pct, pct['cd8_t_cell'] AS cd8_t_cell_pct, pct['cd4_t_cell'] AS cd4_t_cell_pct,
       pct['nk_cell'] AS nk_cell_pct, pct['monocyte'] AS monocyte_pct
FROM (FROM series, schedule) LEFT JOIN visits USING (subject, sample_type, visit_day)
