WITH $master,
baseline AS (
    SELECT cohort_id, m.* FROM cohorts c LEFT JOIN measured m
      ON time_from_treatment_start = coalesce(baseline_time, 0) AND (c.condition IS NULL OR c.condition = m.condition)
     AND (c.treatment IS NULL OR c.treatment = m.treatment) AND (c.sample_type IS NULL OR c.sample_type = m.sample_type)
)
FROM (
    SELECT cohort_id, 'total' AS section, 'samples' AS item, count(sample) AS n FROM baseline GROUP BY ALL
    UNION ALL SELECT cohort_id, 'samples_by_project', project, count(*) FROM baseline GROUP BY ALL
    UNION ALL SELECT cohort_id, 'subjects_by_response', response, count(DISTINCT subject) FROM baseline GROUP BY ALL
    UNION ALL SELECT cohort_id, 'subjects_by_sex', sex, count(DISTINCT subject) FROM baseline GROUP BY ALL
)
WHERE item IS NOT NULL
