WITH $master,
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY condition, population, percentage) AS tied,
           rank() OVER (PARTITION BY condition, population ORDER BY percentage) + (tied - 1) / 2 AS midrank,
           count(*) OVER (PARTITION BY condition, population) AS n
    FROM shares
    WHERE sheet_position > 0 AND sample_type = 'PBMC' AND time_from_treatment_start > 0
        AND condition || treatment IS NOT NULL
),
treatments AS (
    SELECT condition, population, n, count(*) * (avg(midrank) - (n + 1) / 2) ** 2 AS spread,
           sum(tied * tied - 1) AS ties
    FROM ranked GROUP BY condition, population, n, treatment
),
tests AS (
    SELECT condition, population, n, count(*) - 1 AS df,
           12 * sum(spread) / (n * (n + 1)) / nullif(1 - sum(ties) / (n ** 3 - n), 0) AS chi2
    FROM treatments GROUP BY condition, population, n HAVING df > 0
)
SELECT condition, population, df + 1 AS n_treatments, n AS n_samples, if(chi2 < 1e-9, 0, chi2) AS h_statistic,
       round($upper_tail, 4) AS p_value
FROM tests
