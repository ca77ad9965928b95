"""DuckDB SQL equivalents of the corpus queries, limited to the columns that do not depend on a model."""

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

URL_RULE_MATCHES = f"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT *, (SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
           WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)) AS rule
FROM located
"""

DEDUPLICATED_LINES = rf"""
WITH split AS (
    SELECT row_number() OVER () AS document, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWER}) AS key
    FROM (SELECT document, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
), common AS (
    SELECT key, max(doc_id) AS owner FROM lines WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, owner IS NOT NULL AND owner IS DISTINCT FROM doc_id AS dropped FROM lines LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY document, doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS largest,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, largest, NULL) AS refers_to
FROM compared
"""

DOCUMENT_SIZES = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS}) AS size FROM documents)
"""

QUALITY_STATISTICS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT document, place,
           list(word) OVER (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words
), repeated AS (
    SELECT document, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY document, five) > 1
), covered AS (
    SELECT document, count(DISTINCT inside) AS n
    FROM (SELECT document, unnest(range(place, place + 5)) AS inside FROM repeated) GROUP BY document
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (document)
"""
