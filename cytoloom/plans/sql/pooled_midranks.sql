WITH $master
SELECT population, sample, response, percentage, count(*) OVER (PARTITION BY population, percentage) AS n_tied,
       rank() OVER (PARTITION BY population ORDER BY percentage) + (n_tied - 1) / 2 AS midrank
FROM arm_shares
