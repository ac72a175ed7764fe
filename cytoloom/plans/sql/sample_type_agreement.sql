WITH $master,
pooled AS (
    SELECT subject, time_from_treatment_start, sample_type, population, sum(count) / sum(total_count) * 100 AS value
    FROM shares WHERE sheet_position > 0 GROUP BY ALL
)
SELECT other.sample_type, population, count(*) AS n_pairs, avg(other.value - blood.value) AS bias,
       stddev(other.value - blood.value) AS sd, bias - 1.96 * sd AS limit_low, bias + 1.96 * sd AS limit_high
FROM pooled other JOIN pooled blood USING (subject, time_from_treatment_start, population)
WHERE blood.sample_type = 'PBMC' AND other.sample_type != 'PBMC'
GROUP BY other.sample_type, population
