"""Brute-force DuckDB versions of the corpus queries expressible in SQL, run against views of the corpus tables."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

# The license report columns that depend only on exact matches.
EXACT_NOTICES = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(greatest(len(words), 1))) AS place,
           unnest([CASE WHEN words[i + 1:i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                        WHEN words[i + 1:i + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                        WHEN words[i + 1:i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END
                   FOR i IN range(len(words))]) AS label
    FROM texts)
SELECT doc_id, n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM places GROUP BY doc_id, n_words"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(if(len(words) < 2, words, [w[1] || ' ' || w[2] FOR w IN list_zip(words, words[2:])]))
           AS shingles
    FROM texts),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    WHERE one != other AND 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)"""

CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(13, len(words)) AS n FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[i + 1:i + n] FOR i IN range(len(words) - n + 1)]) AS passage FROM items WHERE n > 0),
ahead AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
           AS next_words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(passage))) AS hit
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM items WHERE n > 0)) AS n FROM ahead)
    JOIN windows ON next_words[:n] = passage)
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)"""
