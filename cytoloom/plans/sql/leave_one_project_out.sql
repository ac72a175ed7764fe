WITH $master,
runs AS (SELECT DISTINCT population, unnest([project, NULL]) AS left_out FROM arm_shares),
ranked AS (
    SELECT population, left_out, response = 'yes' AS responder,
           (rank() OVER pooled + count(*) OVER pooled) / 2 AS midrank
    FROM runs JOIN arm_shares USING (population) WHERE (project = left_out) IS NOT TRUE
    WINDOW pooled AS (PARTITION BY population, left_out ORDER BY percentage)
),
estimates AS (
    SELECT population, left_out, count(*) FILTER (responder) AS a, count(*) FILTER (NOT responder) AS b,
           (sum(midrank) FILTER (responder) - a * (a + 1) / 2) / nullif(a * b, 0) AS auc
    FROM ranked GROUP BY population, left_out
)
SELECT p.*, whole.auc, rest.auc AS auc_without
FROM (SELECT population, project, count(*) AS n_samples FROM arm_shares WHERE project IS NOT NULL GROUP BY ALL) p
JOIN estimates whole ON whole.population = p.population AND whole.left_out IS NULL AND whole.auc IS NOT NULL
LEFT JOIN estimates rest ON rest.population = p.population AND rest.left_out = p.project
