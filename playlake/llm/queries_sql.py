"""DuckDB SQL reference implementations of selected corpus reports, used to verify results in tests."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

CONTAMINATED_WORDS = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWER_TEXT}, {_PLAIN_WORD}) AS w FROM benchmark),
windows AS (
    SELECT item, least(len(w), 10) AS width, array_to_string(w[i:i + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 8, 2))) AS i FROM items WHERE len(w) > 0)
),
texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_PLAIN_WORD}) AS w FROM documents),
widths AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts),
phrases AS (
    SELECT doc_id, width, unnest(range(len(w))) AS start,
        unnest([array_to_string(w[i + 1:i + width], ' ') FOR i IN range(len(w))]) AS phrase
    FROM widths
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS found
    FROM (SELECT *, unnest(range(start, start + width)) AS place FROM phrases JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (SELECT *, regexp_replace({_LOWER_TEXT}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

DEDUPLICATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(w) - 49)) AS start,
        unnest([md5(array_to_string(w[i + 1:i + 50], ' ')) FOR i IN range(len(w) - 49)]) AS phrase
    FROM texts
),
copies AS (FROM windows QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM copies),
words AS (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
