WITH $master
SELECT * EXCLUDE (age, sheet_position, in_cohort) FROM master
