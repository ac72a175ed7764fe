WITH treated AS (FROM subjects WHERE condition = 'melanoma' AND treatment = 'miraclib')
SELECT r.subject_id AS subject, c.subject_id AS matched_subject, c.age - r.age AS age_gap
FROM treated r LEFT JOIN treated c
  ON c.response = 'no' AND c.project = r.project AND c.sex = r.sex AND c.age - r.age IS NOT NULL
WHERE r.response = 'yes'
QUALIFY row_number() OVER (PARTITION BY r.subject_id ORDER BY abs(age_gap), c.subject_id) = 1
