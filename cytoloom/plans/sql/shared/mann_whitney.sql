-- The rank-sum test of `observations (grp, responder, value)`.
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY grp, value) AS tied,
           rank() OVER (PARTITION BY grp ORDER BY value) + (tied - 1) / 2 AS midrank
    FROM observations
),
rank_sums AS (
    SELECT grp, count(*) FILTER (responder) AS a, count(*) FILTER (NOT responder) AS b, count(*) AS n,
           median(value) FILTER (responder) AS median_a, median(value) FILTER (NOT responder) AS median_b,
           CASE WHEN count(value) = n THEN sum(midrank) FILTER (responder) - a * (a + 1) / 2 END AS u,
           a * b / 12 * (n + 1 - sum(tied * tied - 1) / (n * (n - 1))) AS variance,
           if(least(a, b) <= 8 AND max(tied) = 1, 'exact', 'asymptotic') AS method
    FROM ranked GROUP BY grp HAVING a > 0 AND b > 0
),
orderings AS (
    WITH RECURSIVE factors AS (
        SELECT a, b, 0 AS i, k, (k = 0)::HUGEINT AS ways
        FROM (SELECT a, b, unnest(range(a * b // 2 + 1)) AS k
            FROM (SELECT DISTINCT a, b FROM rank_sums WHERE method = 'exact'))
        UNION ALL
        SELECT a, b, i + 1, k, sum(step) OVER (PARTITION BY a, b, k % (i + 1) ORDER BY k)
        FROM (SELECT *, ways - lag(ways, greatest(a, b) + i + 1, 0) OVER (PARTITION BY a, b ORDER BY k) AS step
              FROM factors WHERE i < least(a, b))
    )
    SELECT a, b, k, 2 * sum(ways) OVER (PARTITION BY a, b ORDER BY k)
                      / sum(ways * if(2 * k = a * b, 1, 2)) OVER (PARTITION BY a, b) AS exact_p
    FROM factors WHERE i = least(a, b)
),
tests AS (
    SELECT *, CASE WHEN u IS NULL THEN NULL WHEN method = 'exact' THEN least(1, exact_p) ELSE $upper_tail END AS p
    FROM (SELECT *, least(u, a * b - u) AS k, 1 AS df,
                 if(variance = 0, 0, greatest(abs(u - a * b / 2) - 0.5, 0) ** 2 / variance) AS chi2 FROM rank_sums)
    LEFT JOIN orderings USING (a, b, k)
),
comparison AS (
    SELECT unnest(grp), a AS n_responders, b AS n_non_responders,
           round_even(median_a * 1000, 0) / 1000 AS median_responder_pct,
           round_even(median_b * 1000, 0) / 1000 AS median_non_responder_pct,
           u AS u_statistic, round_even(p * 10000, 0) / 10000 AS p_value, coalesce(p < 0.05, false) AS significant,
           method
    FROM tests
)
