WITH $master,
observations AS (
    SELECT {condition: condition, treatment: treatment, sample_type: sample_type, population: population} AS grp,
           response = 'yes' AS responder, percentage AS value
    FROM shares WHERE response IN ('yes', 'no') AND condition || treatment || sample_type IS NOT NULL
),
$mann_whitney,
scaled AS (SELECT *, p * count(*) OVER () / row_number() OVER (ORDER BY p) AS bound FROM tests),
adjusted AS (SELECT *, min(bound) OVER (ORDER BY p DESC) AS q FROM scaled)
SELECT unnest(grp), a AS n_responders, b AS n_non_responders, u AS u_statistic,
       round_even(p * 10000, 0) / 10000 AS p_value, round_even(q * 10000, 0) / 10000 AS q_value, q < 0.05 AS discovery
FROM adjusted
