WITH $master
SELECT * REPLACE (if(abs(slope) < 1e-9, 0, slope) AS slope)
FROM (
    SELECT subject, sample_type, population, count(*) AS n_samples, min(time_from_treatment_start) AS first_time,
           max(time_from_treatment_start) AS last_time, avg(percentage) AS mean_pct,
           regr_slope(percentage, time_from_treatment_start) AS slope
    FROM shares WHERE time_from_treatment_start >= 0 AND sample_type IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT time_from_treatment_start) > 1
)
