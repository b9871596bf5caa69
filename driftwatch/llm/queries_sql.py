"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NUMBERED_ROWS_SQL = "SELECT row_number() OVER () AS line, doc_id, text FROM documents"

# Bitwise CRC-32 of the ID's digits: reversed polynomial, with 0xFFFFFFFF as initial and final XOR.
_ID_CHECKSUM_SQL = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> n) & 1 FOR n IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, next: xor(crc >> 1, 3988292384 * (xor(crc, next) & 1)),
    4294967295
))"""


def _covered_words_sql(window_size: int, partition_key: str) -> str:
    """Build SQL for the word positions covered by windows repeated within a `partition_key` group."""
    return f"""
        SELECT DISTINCT line, unnest(range(place, place + {window_size})) AS place
        FROM (
            SELECT line, place
            FROM (SELECT *, unnest(range(1, len(words) - {window_size} + 2)) AS place FROM split)
            QUALIFY count(*) OVER (
                PARTITION BY {partition_key}, array_to_string(words[place : place + {window_size} - 1], ' ')
            ) > 1
        )"""


BASE_STATISTICS_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT *, {_WORDS_SQL} AS words,
        [part FOR part IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(part, '[^\x20\x09-\x0D]')] AS lines
    FROM ({_NUMBERED_ROWS_SQL})
),
repeats AS (SELECT line, count(*) AS covered FROM ({_covered_words_sql(8, "line")}) GROUP BY line)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (line)
"""

REPEATED_WINDOWS_SQL = f"""
WITH split AS MATERIALIZED (SELECT line, doc_id, {_WORDS_SQL} AS words FROM ({_NUMBERED_ROWS_SQL})),
kept AS (
    SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN ({_covered_words_sql(35, "true")}) USING (line, place)
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (line)
"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS MATERIALIZED (
    SELECT line, doc_id, {_ID_CHECKSUM_SQL} % 7 IS NOT DISTINCT FROM 2 AS held_out,
        unnest(list_append({_WORDS_SQL}, '')) AS token
    FROM (
        SELECT * REPLACE (
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        )
        FROM ({_NUMBERED_ROWS_SQL})
    )
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY line, doc_id, held_out, train_tokens
"""
