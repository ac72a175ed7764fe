WITH $master,
observations AS (
    SELECT {population: population} AS grp, response = 'yes' AS responder, sum(count) / sum(total_count) * 100 AS value
    FROM arm_shares GROUP BY population, response, subject
),
$mann_whitney
SELECT * EXCLUDE (method) FROM comparison
