"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. They read from a ``documents`` view."""

_WORDS_CTE = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
)"""

# Word positions covered by an n-gram that occurs more than once within the given scope.
_COVERED_POSITIONS_CTE = """, windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width} - 1 FOLLOWING
    ) AS passage
    FROM words QUALIFY place + {width} <= n_words
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + {width})) AS place
    FROM (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY {scope}) > 1)
)"""

QUALITY_COUNTS = (
    _WORDS_CTE + _COVERED_POSITIONS_CTE.format(width=3, scope="doc_id, passage") + r"""
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (
    SELECT *, list_filter(split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
) LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY doc_id) USING (doc_id)
"""
)

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
    doc_id = keep_id AS kept, sha256(folded) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
WINDOW same_text AS (PARTITION BY folded)
"""

REPEATED_PASSAGE_REPORT = (
    _WORDS_CTE + _COVERED_POSITIONS_CTE.format(width=35, scope="passage") + """
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
) USING (doc_id)
"""
)
