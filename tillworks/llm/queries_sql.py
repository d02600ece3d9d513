"""DuckDB reference queries for testing the corpus jobs, covering the parts of their output expressible in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHABETS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWER_WORDS = (
    f"regexp_extract_all(translate(coalesce(text, ''), {_ALPHABETS}), {_WORD_PATTERN})"
)

# CRC-32 of doc_id as a string, computed bit by bit because DuckDB has no built-in CRC-32 function.
_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384), 4294967295
))"""

_WORDS_CTE = """words AS (
    SELECT line, doc_id, len(w) AS total, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS place FROM texts
)"""


def _following_window(window_size: int) -> str:
    """Build the ``lead`` expressions that select the n-gram starting at each row of ``words``."""
    return ", ".join(
        f"lead(word, {offset}) OVER (PARTITION BY line ORDER BY place)"
        for offset in range(window_size)
    )


UNIGRAM_SCORES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, ({_ID_CRC32} % 7 = 2) IS TRUE AS held_out,
           list_append({_LOWER_WORDS}, '') AS tokens
    FROM documents
),
tokens AS (SELECT line, doc_id, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY line, doc_id, held_out, n"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE texts AS MATERIALIZED (SELECT row_number() OVER () AS line, doc_id, {_LOWER_WORDS} AS w FROM documents),
{_WORDS_CTE},
shingles AS (
    SELECT DISTINCT line, doc_id, concat_ws(' ', {_following_window(5)}) AS shingle
    FROM words QUALIFY place <= greatest(total - 4, 1)
),
members AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY line) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM members x JOIN members y USING (shingle)
    GROUP BY x.line, y.line, a, b, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts LEFT JOIN (SELECT DISTINCT line, size FROM members) USING (line)
     LEFT JOIN (SELECT a, min(b) AS smallest FROM reach GROUP BY a) ON doc_id = a"""

MATCHING_URL_RULES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
),
parsed AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ALPHABETS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT *, (
    SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM parsed"""

SOURCE_SIZES = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})) AS size FROM documents)"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       IF(payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest, 'revisit', 'response') AS record_type,
       IF(record_type = 'revisit', largest, NULL) AS refers_to
FROM (SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS largest FROM payloads)"""

QUALITY_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS w,
           [part FOR part IN string_split(body, chr(10)) IF regexp_matches(part, {_WORD_PATTERN})] AS parts
    FROM documents
),
{_WORDS_CTE},
windows AS (SELECT line, place AS start, [{_following_window(3)}] AS trio FROM words QUALIFY place <= total - 2),
repeats AS (
    SELECT line, count(DISTINCT start + step) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY line, trio) > 1), range(3) steps(step) GROUP BY line
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(parts) - len(list_distinct(parts)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND 5 * n_dup_lines <= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 100 * len(regexp_extract_all(body, '\p{{Lu}}')) <= 30 * length(body)
           AND 100 * len(regexp_extract_all(body, '[0-9]')) <= 40 * length(body) AS kept
FROM texts LEFT JOIN repeats USING (line)"""
