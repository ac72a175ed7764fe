WITH $master,
observations AS (
    SELECT {cohort_id: cohort_id, population: population} AS grp, response = 'yes' AS responder, percentage AS value
    FROM master m JOIN cohorts c
      ON (c.condition IS NULL OR c.condition = m.condition) AND (c.treatment IS NULL OR c.treatment = m.treatment)
     AND (c.sample_type IS NULL OR c.sample_type = m.sample_type)
    WHERE response IN ('yes', 'no') AND sheet_position > 0
),
$mann_whitney
SELECT * EXCLUDE (method) FROM comparison
