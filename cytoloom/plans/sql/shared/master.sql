-- Every count that has a stored sample and subject.
master AS (
    SELECT sample_id AS sample, population, count, subject_id AS subject, sample_type, time_from_treatment_start,
           project, condition, treatment, response, sex, age,
           sum(count) OVER (PARTITION BY sample_id)::BIGINT AS total_count,
           count / nullif(total_count, 0) * 100 AS percentage,
           list_position(['b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'], population) AS sheet_position,
           condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC' AS in_cohort
    FROM cell_counts JOIN samples USING (sample_id) JOIN subjects USING (subject_id)
),
measured AS (SELECT DISTINCT * EXCLUDE (population, count, percentage, sheet_position) FROM master),
shares AS (FROM master WHERE total_count > 0),
arms AS (FROM master WHERE in_cohort AND response IN ('yes', 'no') AND sheet_position > 0),
arm_shares AS (FROM arms WHERE total_count > 0)
