WITH $master
SELECT sample, total_count, population, count, percentage FROM master
