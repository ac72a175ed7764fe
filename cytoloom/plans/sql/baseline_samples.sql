WITH $master
SELECT * EXCLUDE (age, in_cohort) FROM measured WHERE in_cohort AND time_from_treatment_start = 0
