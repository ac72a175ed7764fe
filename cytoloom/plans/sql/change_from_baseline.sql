WITH $master
SELECT sample, population, subject, time_from_treatment_start, percentage, baseline_pct,
       percentage - baseline_pct AS change, percentage / nullif(baseline_pct, 0) AS fold_change
FROM shares JOIN (
    SELECT subject, sample_type, population, sum(count) / sum(total_count) * 100 AS baseline_pct
    FROM shares WHERE time_from_treatment_start = 0 GROUP BY ALL
) USING (subject, sample_type, population)
WHERE time_from_treatment_start > 0
