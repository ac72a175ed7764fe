WITH $master
SELECT condition, treatment, sample_type, project, response, sex, count(*) AS n_samples,
       count(DISTINCT subject) AS n_subjects
FROM measured WHERE time_from_treatment_start = 0 AND condition || treatment || sample_type IS NOT NULL
GROUP BY condition, treatment, sample_type, CUBE (project, response, sex)
HAVING grouping(project, response, sex) = 4 * (project IS NULL)::INT + 2 * (response IS NULL)::INT + (sex IS NULL)::INT
