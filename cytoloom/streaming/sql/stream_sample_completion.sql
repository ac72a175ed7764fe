WITH firsts AS (
    SELECT sample_id, population, count(DISTINCT reading_id) AS n, min(received_at) AS received_at
    FROM count_readings
    WHERE sample_id IS NOT NULL AND count IS NOT NULL
      AND population IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte')
    GROUP BY ALL
),
assembled AS (
    SELECT sample_id, sum(n)::BIGINT AS n_readings, list(population) AS present,
           min(received_at) AS first_received_at, max(received_at) AS last_first
    FROM firsts GROUP BY ALL
)
SELECT sample_id, n_readings, len(present) AS n_populations,
       coalesce(array_to_string([name FOR name IN ['b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte']
                                 IF NOT list_contains(present, name)], ', '), '') AS missing,
       first_received_at, if(len(present) = 5, last_first, NULL) AS completed_at
FROM assembled
