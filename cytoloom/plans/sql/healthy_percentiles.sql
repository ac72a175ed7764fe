WITH $master,
norms AS (
    SELECT sample_type, population, value, count(*) AS tied,
           sum(tied) OVER (PARTITION BY sample_type, population ORDER BY value) AS up_to
    FROM (SELECT sample_type, population, subject, sum(count) / sum(total_count) * 100 AS value
          FROM shares WHERE condition = 'healthy' GROUP BY ALL)
    GROUP BY sample_type, population, value
),
sizes AS (SELECT sample_type, population, sum(tied)::BIGINT AS n_reference FROM norms GROUP BY ALL)
SELECT sample, p.population, percentage, n_reference,
       100 * coalesce(up_to - if(value = percentage, tied / 2, 0), 0) / n_reference AS healthy_percentile
FROM (FROM shares JOIN sizes USING (sample_type, population) WHERE condition != 'healthy') p
ASOF LEFT JOIN norms n ON p.sample_type = n.sample_type AND p.population = n.population AND percentage >= value
