SELECT project, condition, treatment, n_subjects, n AS n_assessed, k AS n_responders, rate AS response_rate,
       if(rate = 0, 0, (rate + zz / 2 - sqrt(zz * rate * (1 - rate) + zz * zz / 4)) / (1 + zz)) AS ci_low,
       if(rate = 1, 1, (rate + zz / 2 + sqrt(zz * rate * (1 - rate) + zz * zz / 4)) / (1 + zz)) AS ci_high
FROM (
    SELECT project, condition, treatment, count(*) AS n_subjects, count(*) FILTER (response IN ('yes', 'no')) AS n,
           count(*) FILTER (response = 'yes') AS k, k / nullif(n, 0) AS rate, 1.96 ** 2 / nullif(n, 0) AS zz
    FROM subjects WHERE project || condition || treatment IS NOT NULL GROUP BY project, condition, treatment
)
