WITH $master,
candidates AS (
    SELECT population, percentage AS cutoff,
           count(*) FILTER (response = 'yes') OVER whole AS a, count(*) FILTER (response = 'no') OVER whole AS b,
           count(*) FILTER (response = 'yes') OVER above AS a_above,
           count(*) FILTER (response = 'no') OVER above AS b_above,
           a_above * b - b_above * a AS gap
    FROM arm_shares WHERE time_from_treatment_start = 0
    WINDOW whole AS (PARTITION BY population), above AS (PARTITION BY population ORDER BY percentage DESC)
)
SELECT population, cutoff, if(gap >= 0, 'high', 'low') AS direction,
       if(gap >= 0, a_above, a - a_above) / a AS sensitivity, if(gap >= 0, b - b_above, b_above) / b AS specificity
FROM candidates WHERE a > 0 AND b > 0
QUALIFY row_number() OVER (PARTITION BY population ORDER BY abs(gap) DESC, cutoff) = 1
