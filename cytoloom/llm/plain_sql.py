"""Reference implementations of the corpus queries in DuckDB SQL, used as test oracles and not designed to scale."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM texts WINDOW ranked AS (PARTITION BY content ORDER BY chars DESC, doc_id)
"""

SIMILAR_EMBEDDINGS = """
WITH RECURSIVE
usable AS (
    SELECT vec_id, label, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, coalesce(any_value(n), 0) AS n_links, min(other) AS component_id, vec_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT vec_id, count(*) AS n FROM links GROUP BY vec_id) USING (vec_id) GROUP BY vec_id
"""

URL_VERDICTS = f"""
WITH urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(site, beginning, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
),
judged AS (
    SELECT urls.*, site || beginning AS rule, verdict,
           list_max(list_intersect(regexp_extract_all(translate(host || path, {_LOWER}), '[a-z0-9]+'),
                                   ['ads', 'adult', 'bets', 'casino', 'pills', 'porn', 'spam'])) AS word
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, beginning)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || beginning) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
       if(rule IS NULL, '^' || word || '^', NULL) AS wildcard
FROM judged
"""
