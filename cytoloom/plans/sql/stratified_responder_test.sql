WITH $master,
observations AS (
    SELECT {population: population, project: project} AS grp, response = 'yes' AS responder, percentage AS value
    FROM arm_shares WHERE project IS NOT NULL
),
$mann_whitney,
combined AS (
    SELECT grp.population AS population, count(*) AS n_projects, sum(n)::BIGINT AS n_samples,
           sum((u - a * b / 2) / (n + 1)) / nullif(sqrt(sum(variance / (n + 1) ** 2)), 0) AS z
    FROM tests GROUP BY ALL
)
SELECT * EXCLUDE (chi2, df), round($upper_tail, 4) AS p_value FROM (SELECT *, z * z AS chi2, 1 AS df FROM combined)
