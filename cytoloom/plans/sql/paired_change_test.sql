WITH $master,
visits AS (
    SELECT population, response, subject, time_from_treatment_start AS day, sum(count) / sum(total_count) * 100 AS value
    FROM arm_shares GROUP BY ALL
),
ranked AS (
    SELECT population, response, later.day, later.value - base.value AS change,
           count(*) OVER (PARTITION BY population, response, later.day, abs(change)) AS tied,
           rank() OVER (PARTITION BY population, response, later.day ORDER BY abs(change)) + (tied - 1) / 2 AS midrank
    FROM visits later JOIN visits base USING (population, response, subject)
    WHERE base.day = 0 AND later.day > 0 AND change != 0
),
tests AS (
    SELECT population, response, day, count(*) AS n, median(change) AS median_change,
           sum(if(change > 0, midrank, 0)) AS w_plus, 1 AS df,
           (w_plus - n * (n + 1) / 4) ** 2 / (n * (n + 1) * (2 * n + 1) / 24 - sum(tied * tied - 1) / 48) AS chi2
    FROM ranked GROUP BY population, response, day
)
SELECT population, response, day AS time_from_treatment_start, n AS n_pairs, median_change, w_plus,
       round($upper_tail, 4) AS p_value
FROM tests
