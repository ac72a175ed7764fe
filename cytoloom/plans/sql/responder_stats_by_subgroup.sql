WITH $master,
observations AS (
    SELECT {factor: factor, level: level, population: population} AS grp, response = 'yes' AS responder,
           percentage AS value
    FROM (SELECT *, unnest(['project', 'time', 'sex']) AS factor,
                 unnest([project, time_from_treatment_start::VARCHAR, sex]) AS level FROM arm_shares)
    WHERE level IS NOT NULL
),
$mann_whitney
FROM comparison
