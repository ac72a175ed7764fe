WITH $master
SELECT sample, total_count, population, count, percentage, count(DISTINCT sample) OVER () AS n_samples
FROM master WHERE population IN ('cd8_t_cell', 'dendritic_cell')
