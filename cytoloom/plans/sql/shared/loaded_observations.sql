observations AS (
    SELECT {population: population} AS grp, response = 'yes' AS responder, count / nullif(total_count, 0) * 100 AS value
    FROM (SELECT response, total_count, unnest(populations) AS population, unnest(counts) AS count
          FROM loaded_cohort WHERE response IN ('yes', 'no'))
)
