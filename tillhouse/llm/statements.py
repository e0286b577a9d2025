"""Reference SQL for the corpus queries, used to document and validate their results.

The statements run on DuckDB over the corpus tables, and are written for clarity rather than
scalability.
"""

URL_VERDICTS = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT urls.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS best ON true
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, number, line,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(line, number)
), totals AS (
    SELECT source, count(*) AS n_pages FROM documents GROUP BY source
), judged AS (
    SELECT lines.*, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, content) AS n_with,
           content <> '' AND n_with >= 3 AND n_with / n_pages > 0.01 AS dropped
    FROM lines JOIN totals ON lines.source IS NOT DISTINCT FROM totals.source
)
SELECT doc_id, documents.source, count(number) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped),
                left(documents.text, 0)) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.source, documents.text
"""

QUALITY_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS run
    FROM split, unnest(words) WITH ORDINALITY AS parts(word, place)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

NAMED_LICENCES = r"""
WITH phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')
), split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, place - 1 AS start, string_agg(word || ' ', '') OVER four AS run
    FROM split, unnest(words) WITH ORDINALITY AS parts(word, place)
    WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), places AS (
    SELECT doc_id, start, label FROM runs JOIN phrases ON starts_with(run, phrase || ' ')
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER three AS shingle
    FROM split, unnest(words) WITH ORDINALITY AS parts(word, place)
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER three = 3
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    GROUP BY one_id, other_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 90 * (one.n_shingles + other.n_shingles - count(*))
), reached(doc_id, end_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other_id FROM reached JOIN links ON end_id = one_id
)
SELECT doc_id, n_shingles, min(end_id) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
