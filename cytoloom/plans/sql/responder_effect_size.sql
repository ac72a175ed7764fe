WITH $master,
placed AS (
    SELECT population, response,
           (rank() OVER pooled + count(*) OVER pooled - rank() OVER own - count(*) OVER own) / 2
               / (count(*) OVER (PARTITION BY population) - count(*) OVER (PARTITION BY population, response)) AS beaten
    FROM arm_shares
    WINDOW pooled AS (PARTITION BY population ORDER BY percentage),
           own AS (PARTITION BY population, response ORDER BY percentage)
)
SELECT population, count(*) FILTER (response = 'yes') AS n_responders,
       count(*) FILTER (response = 'no') AS n_non_responders,
       1 - avg(beaten) FILTER (response = 'no') AS auc,
       sqrt(var_samp(beaten) FILTER (response = 'yes') / n_responders
            + var_samp(beaten) FILTER (response = 'no') / n_non_responders) AS std_error,
       greatest(0, auc - 1.96 * std_error) AS ci_low, least(1, auc + 1.96 * std_error) AS ci_high
FROM placed WHERE isfinite(beaten) GROUP BY population HAVING least(n_responders, n_non_responders) > 1
