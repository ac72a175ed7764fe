WITH $master
SELECT sample, population, project, sample_type, percentage, q1, q3, if(percentage < q1, 'low', 'high') AS side
FROM shares JOIN (
    SELECT project, sample_type, population, quantile_cont(percentage, 0.25) AS q1,
           quantile_cont(percentage, 0.75) AS q3
    FROM shares GROUP BY ALL
) USING (project, sample_type, population)
WHERE greatest(q1 - percentage, percentage - q3) > 1.5 * (q3 - q1) + 1e-9
