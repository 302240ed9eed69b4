"""Brute-force DuckDB SQL reference implementations of the reports in ``queries``."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = "coalesce(text, '')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWER_WORDS = f"regexp_extract_all({_LOWER.format(_TEXT)}, {_WORD_PATTERN})"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER.format(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _word_windows_sql(table: str, key: str, n_words: int) -> str:
    """Build a subquery returning each word's position (``start``) and the ``phrase`` of up to ``n_words`` from it."""
    return f"""(
        SELECT {key}, n_words, start,
               list(word) OVER (PARTITION BY {key} ORDER BY start ROWS BETWEEN CURRENT ROW AND {n_words - 1} FOLLOWING)
                   AS phrase
        FROM (
            SELECT {key}, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
            FROM {table}
        )
    )"""


BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT row_number() OVER () AS row, item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
item_windows AS (
    SELECT item, len(phrase) AS n, phrase FROM {_word_windows_sql("items", "row, item", 10)} WHERE n = least(n_words, 10)
),
doc_windows AS (
    SELECT doc_id, start, n, phrase[1:n] AS phrase
    FROM {_word_windows_sql("docs", "doc_id", 10)}, (SELECT DISTINCT n FROM item_windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + n)) AS place FROM doc_windows NATURAL JOIN item_windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

URL_VERDICTS = rf"""
WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
urls AS (
    SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
       coalesce(rules.verdict, if(regexp_matches('.' || urls.host, 'casino|-bets\.|pills|\.(adult-|spam-|ads[-.])'),
                                  'block', 'allow')) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Covers the ``language_model_scores`` columns preceding ``score``.
WORD_FREQUENCY_SCORES = f"""
WITH docs AS (SELECT doc_id, {{held_out}} AS held_out, list_append({_LOWER_WORDS}, '') AS tokens FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(tokens) AS token FROM docs),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

COMMON_LINE_REMOVAL = rf"""
WITH docs AS (SELECT doc_id, string_split({_TEXT}, chr(10)) AS lines FROM documents),
lines AS (
    SELECT *, {_LOWER.format(r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')")} AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM docs)
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id != keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(doc_id = keeper, true)), ''))
           AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
members AS MATERIALIZED (
    SELECT doc_id, phrase AS shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM {_word_windows_sql("docs", "doc_id", 5)} WHERE len(phrase) = least(n_words, 5) GROUP BY doc_id, phrase
),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner FROM members one JOIN members other USING (shingle)
    WHERE one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached (doc_id, partner) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM members WHERE members.doc_id = reached.doc_id) AS n_shingles,
       min(partner) AS component_id
FROM reached GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(payload_bytes >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""

REPEATED_SUBSTRING_REMOVAL = f"""
WITH docs AS (SELECT doc_id, encode({_TEXT}) AS bytes, strlen({_TEXT}) AS n_bytes FROM documents),
blocks AS (
    SELECT doc_id, skipped, bytes[skipped + 1:skipped + 177] AS block
    FROM (SELECT doc_id, bytes, unnest(range(0, n_bytes - 49, 128)) AS skipped FROM docs)
),
windows AS (
    SELECT doc_id, skipped + place AS start, min(doc_id) OVER (PARTITION BY block[place:place + 49]) AS earliest
    FROM (SELECT *, unnest(range(1, octet_length(block) - 48)) AS place FROM blocks)
),
repeats AS (
    SELECT doc_id, start, lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS reach
    FROM windows WHERE doc_id > earliest
),
gaps AS (
    SELECT doc_id, max(start + 50) AS rest,
           list([coalesce(reach, 1), start - 1] ORDER BY start) FILTER (coalesce(start > reach, true)) AS gaps
    FROM repeats GROUP BY doc_id
),
kept AS (
    SELECT doc_id, n_bytes, coalesce(len(gaps), 0) AS n_spans, unhex(array_to_string(
        [hex(bytes[gap[1]:gap[2]]) FOR gap IN list_append(coalesce(gaps, []), [coalesce(rest, 1), n_bytes])], ''
    )) AS kept
    FROM docs LEFT JOIN gaps USING (doc_id)
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM kept
"""

# Covers the ``quality_verdicts`` columns preceding ``kept``.
QUALITY_COUNTS = f"""
WITH docs AS (
    SELECT doc_id, {_TEXT} AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
repeated AS (FROM {_word_windows_sql("docs", "doc_id", 5)} QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(body) - length(regexp_replace(body, {_WORD_PATTERN}, '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""
