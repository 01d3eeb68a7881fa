"""DuckDB SQL reference implementations of the deterministic corpus jobs, using the same input tables."""

from tablelearn.llm.quality_rules import STOP_WORDS

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TEXTS_CTE = (
    "texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)"
)

EXACT_DUPLICATES_SQL = rf"""
WITH {_TEXTS_CTE}
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY length(text) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS content FROM texts)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_TEXTS_CTE},
words AS (
    SELECT doc_id,
        regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS w
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(if(len(w) = 1, w, [w[n] || ' ' || w[n + 1] FOR n IN range(1, len(w))])) AS shingle
    FROM words
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""

QUALITY_RULES_SQL = rf"""
WITH {_TEXTS_CTE},
parts AS (
    SELECT doc_id, text, regexp_extract_all(text, {_WORD_PATTERN}) AS w,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM texts
),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS start, unnest([w[n:n + 2] FOR n IN range(1, len(w) - 1)]) AS three
    FROM parts
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(w) AS n_words, coalesce(list_sum([length(word) FOR word IN w]), 0)::BIGINT AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        concat_ws(',',
            if(n_words < 50, 'n_words', NULL),
            if(word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 12, 'mean_word_length', NULL),
            if(10 * n_symbols > n_words, 'symbols_per_word', NULL),
            if(50 * len([1 FOR word IN w IF lower(word) IN {tuple(sorted(STOP_WORDS))}]) < greatest(n_words, 1),
                'stop_word_share', NULL),
            if(2 * n_repeat_words > n_words, 'repeat_word_share', NULL),
            if(2 * n_dup_lines > len(lines), 'dup_line_share', NULL),
            if(10 * len([1 FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦▪][\s\v]')]) > 9 * len(lines),
                'bullet_line_share', NULL),
            if(10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) > 3 * len(lines),
                'ellipsis_line_share', NULL)
        ) AS failed_rules
    FROM parts LEFT JOIN repeats USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM measured
"""
