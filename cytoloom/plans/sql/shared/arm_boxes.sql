$master,
boxed AS (
    SELECT population, if(response = 'yes', 'responder', 'non-responder') AS arm, sample, percentage,
           q[1] AS q1, q[2] AS median, q[3] AS q3, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
    FROM arms JOIN (
        SELECT population, response,
               if(count(percentage) = count(*), quantile_cont(percentage, [0.25, 0.5, 0.75]), NULL) AS q
        FROM arms GROUP BY ALL
    ) USING (population, response)
)
