SELECT 'total' AS section, 'samples' AS item, count(*) AS n FROM baseline
UNION ALL SELECT 'samples_by_project', project, count(*) FROM baseline WHERE project IS NOT NULL GROUP BY project
UNION ALL SELECT 'subjects_by_response', response, count(DISTINCT subject) FROM baseline WHERE response IS NOT NULL
    GROUP BY response
UNION ALL SELECT 'subjects_by_sex', sex, count(DISTINCT subject) FROM baseline WHERE sex IS NOT NULL GROUP BY sex
