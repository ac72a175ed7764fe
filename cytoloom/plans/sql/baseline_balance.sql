WITH $master,
levels AS (
    SELECT factor, count(*) FILTER (response = 'yes') AS responders, count(*) AS n,
           sum(responders) OVER (PARTITION BY factor) / sum(n) OVER (PARTITION BY factor) AS rate
    FROM (SELECT response, unnest(['project', 'sex', 'age_decade']) AS factor,
                 unnest([project, sex, floor(age / 10)::VARCHAR]) AS level
          FROM subjects
          WHERE response IN ('yes', 'no')
            AND subject_id IN (SELECT subject FROM measured WHERE in_cohort AND time_from_treatment_start = 0))
    WHERE level IS NOT NULL GROUP BY factor, level
),
tests AS (
    SELECT factor, sum(n)::BIGINT AS n_subjects, count(*) - 1 AS df,
           sum((responders - n * rate) ** 2 / (n * rate)
               + (n - responders - n * (1 - rate)) ** 2 / (n * (1 - rate))) AS chi2
    FROM levels WHERE rate > 0 AND rate < 1 GROUP BY factor HAVING df > 0
)
SELECT factor, n_subjects, df + 1 AS n_levels, chi2 AS chi_square, round($upper_tail, 4) AS p_value,
       sqrt(chi2 / n_subjects) AS cramers_v
FROM tests
