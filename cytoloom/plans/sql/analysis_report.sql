WITH $cohort_comparison,
baseline AS (FROM measured WHERE in_cohort AND time_from_treatment_start = 0)
$baseline_sections
UNION ALL SELECT 'frequencies', 'rows', count(*) FROM master
UNION ALL SELECT 'frequencies', 'samples', count(*) FROM measured
UNION ALL SELECT 'significant', population, row_number() OVER (ORDER BY sheet_position)
          FROM comparison JOIN (SELECT DISTINCT population, sheet_position FROM arms) USING (population)
              WHERE significant
