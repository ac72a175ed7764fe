WITH $cohort_comparison
SELECT (SELECT coalesce(string_agg(DISTINCT population, ', ' ORDER BY population), '') FROM master) AS populations,
       count(*) AS n_samples,
       (SELECT coalesce(string_agg(population, ', ' ORDER BY sheet_position), '')
        FROM comparison JOIN (SELECT DISTINCT population, sheet_position FROM arms) USING (population)
        WHERE significant) AS significant_populations,
       count(*) FILTER (in_cohort AND time_from_treatment_start = 0) AS n_baseline_samples
FROM measured
