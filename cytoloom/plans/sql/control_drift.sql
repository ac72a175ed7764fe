WITH $cleaned_rows, $loaded_rows,
runs AS (
    SELECT *, unnest(populations) AS population, unnest(counts) / total_count * 100 AS percentage
    FROM loaded WHERE sample_type IS NOT NULL AND total_count > 0
)
SELECT sample, population, subject, source_file, percentage, avg(percentage) OVER earlier AS prior_mean,
       if(stddev(percentage) OVER earlier < 1e-9, 0, stddev(percentage) OVER earlier) AS prior_sd,
       abs(percentage - prior_mean) > 3 * prior_sd + 1e-9 AS out_of_control
FROM runs
WINDOW earlier AS (PARTITION BY subject, sample_type, population ORDER BY row_id
                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20
