WITH sound AS (
    FROM samples
    WHERE sample_id NOT IN (SELECT id FROM ($check_store_integrity) WHERE finding != 'subject_without_samples')
),
spellings AS (
    SELECT sample_id AS id, 'sample_type' AS label, sample_type AS spelling FROM sound
    UNION ALL
    SELECT subject_id, unnest(['condition', 'treatment', 'response', 'sex']),
           unnest([condition, treatment, response, sex])
    FROM subjects SEMI JOIN sound USING (subject_id)
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY label, spelling) AS n,
           translate(regexp_replace(spelling, $padding, '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM spellings
),
unified AS (
    SELECT *, first_value(spelling) OVER (PARTITION BY label, folded ORDER BY n DESC, spelling) AS usual FROM counted
),
labelled AS (
    SELECT sample_id, subject_id, map(list(label), list(usual)) AS labels,
           bool_or(spelling IS DISTINCT FROM usual) AS relabelled
    FROM sound JOIN unified ON id = if(label = 'sample_type', sample_id, subject_id) GROUP BY ALL
)
SELECT sample_id AS sample, subject_id AS subject, labels['sample_type'] AS sample_type,
       labels['condition'] AS condition, labels['treatment'] AS treatment, labels['response'] AS response,
       labels['sex'] AS sex, total_count, relabelled
FROM labelled JOIN (SELECT sample_id, sum(count)::BIGINT AS total_count FROM cell_counts GROUP BY ALL) USING (sample_id)
