SELECT 'cell_frequencies' AS result, sample AS row_key, population AS field, percentage AS value FROM ($frequency_table)
UNION ALL
SELECT 'responder_stats', population,
       unnest(['n_responders', 'n_non_responders', 'median_responder_pct', 'median_non_responder_pct',
               'u_statistic', 'p_value']),
       unnest([n_responders, n_non_responders, median_responder_pct, median_non_responder_pct, u_statistic, p_value])
FROM ($responder_stats)
UNION ALL SELECT 'subset_summary', section, item, n FROM ($baseline_summary)
