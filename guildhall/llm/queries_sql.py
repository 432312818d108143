"""Simple DuckDB reference implementations of the queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT row_number() OVER () AS node, doc_id, [translate(word, {_LOWERCASE_TRANSLATE_ARGS}) FOR word IN {_WORDS_SQL}] AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT node, doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))
    ]) AS shingles
    FROM worded
), held AS (
    SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.node, two.node AS other
    FROM held one JOIN held two USING (shingle)
    GROUP BY one.node, two.node, one.size, two.size
    HAVING 100 * count(*) >= 75 * (one.size + two.size - count(*))
), reach AS (
    SELECT node, node AS other FROM sets
    UNION
    SELECT reach.node, links.other FROM reach JOIN links ON reach.other = links.node
)
SELECT own.doc_id, len(own.shingles) AS n_shingles, min(reached.doc_id) AS component_id, count(*) AS component_size
FROM reach JOIN sets own USING (node) JOIN sets reached ON reach.other = reached.node
GROUP BY own.node, own.doc_id, n_shingles
"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
    SELECT row_number() OVER () AS place, page_id, url,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict, url
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
"""
