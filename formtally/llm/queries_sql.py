"""DuckDB reference queries for the parts of the corpus reports that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Assumes unique ids. Compares every pair of documents that share a shingle.
NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingled AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[n:n + 3], ' ') FOR n IN range(1, least(len(words), greatest(len(words) - 3, 1)) + 1)
    ]) AS shingles
    FROM worded
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

# The columns of the quality report that do not depend on other documents.
QUALITY_SIGNALS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT row, start,
           list(word) OVER (PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
    QUALIFY len(five) = 5
),
twins AS (SELECT row, start FROM windows QUALIFY count(*) OVER (PARTITION BY row, five) > 1),
repeated AS (
    SELECT row, count(DISTINCT word) AS n
    FROM (SELECT row, unnest(range(start, start + 5)) AS word FROM twins) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (row)
"""

# The columns of the license report that come from exact phrase matches.
LICENSE_PHRASES = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
labelled AS (
    SELECT doc_id, [
        CASE WHEN words[n:n + 1] = ['mit', 'license'] THEN 'mit'
             WHEN words[n:n + 1] = ['apache', 'license'] THEN 'apache'
             WHEN words[n:n + 2] = ['general', 'public', 'license'] THEN 'gpl' END
        FOR n IN range(1, len(words) + 1)
    ] AS labels
    FROM worded
),
placed AS (SELECT *, [n FOR n IN range(len(labels)) IF labels[n + 1] IS NOT NULL] AS starts FROM labelled)
SELECT doc_id, len(labels) AS n_words, len(starts) AS n_base, list_min(starts) AS first_word,
       list_max(starts) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed
"""
