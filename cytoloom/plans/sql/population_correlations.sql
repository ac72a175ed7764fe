WITH $master,
ranked AS (
    SELECT response, sample, population, (rank() OVER ordered + count(*) OVER ordered) / 2 AS midrank
    FROM (FROM arm_shares QUALIFY count(*) OVER (PARTITION BY sample) = 5)
    WINDOW ordered AS (PARTITION BY response, population ORDER BY percentage)
)
SELECT response, a.population AS population_a, b.population AS population_b, count(*) AS n_samples,
       if(min(a.midrank) < max(a.midrank) AND min(b.midrank) < max(b.midrank), corr(a.midrank, b.midrank), NULL) AS rho
FROM ranked a JOIN ranked b USING (response, sample) WHERE a.population < b.population GROUP BY ALL
