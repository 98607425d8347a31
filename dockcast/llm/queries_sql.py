"""DuckDB SQL reference implementations of some of the corpus queries. Input tables must have unique ids."""

_WORDS = r"""
coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
), [])
"""

# Connected components of ``items (id)`` over symmetric ``links (id, other)``: each item's degree and min reachable id.
_CLASSES = """
reached AS (SELECT id, id AS other FROM items UNION SELECT r.id, l.other FROM reached r JOIN links l ON r.other = l.id),
classes AS (
    SELECT id, min(other) AS smallest, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id
)
"""

REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, hex(coalesce(text, '')) AS digits, length(digits) // 2 AS n_bytes FROM documents),
chunks AS (
    SELECT doc_id, unnest(range(0, n_bytes, 100)) AS first, unnest(regexp_extract_all(digits, '.{1,200}')) AS chunk
    FROM texts
),
stretches AS (SELECT *, chunk || lead(chunk, 1, '') OVER (PARTITION BY doc_id ORDER BY first) AS stretch FROM chunks),
places AS (
    SELECT doc_id, first + step AS place, substr(stretch, 2 * step + 1, 200) AS following
    FROM (SELECT *, unnest(range(length(chunk) // 2)) AS step FROM stretches)
),
judged AS (
    SELECT doc_id, place, following[:2] AS byte,
           length(following) = 200 AND row_number() OVER (PARTITION BY following ORDER BY doc_id, place) > 1 AS repeats
    FROM places
),
covered AS (SELECT *, max(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS gone FROM judged),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id, n_bytes
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words, len(words) AS n_words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id, unnest([words[n + 1 : n + size] FOR n IN range(len(words) - size + 1)]) AS phrase FROM items
),
places AS (SELECT doc_id, unnest(range(n_words)) AS place, unnest(words) AS word FROM texts),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places
),
phrases AS (SELECT doc_id, place, words[:size] AS phrase FROM ahead, (SELECT DISTINCT size FROM items)),
hits AS (SELECT doc_id, item_id, unnest(range(len(phrase))) + place AS place FROM phrases JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::TEXT, ',' ORDER BY item_id::TEXT), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE items AS (SELECT doc_id AS id, text, {_WORDS} AS words FROM documents),
places AS (SELECT id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM items),
listed AS (
    SELECT id, string_agg(word, ' ') OVER (PARTITION BY id ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM places QUALIFY place >= least(4, n_words - 1)
    UNION SELECT id, text FROM items WHERE len(words) = 0 AND text <> ''
),
shingles AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM listed),
links AS (
    SELECT a.id, b.id AS other FROM shingles a JOIN shingles b USING (shingle) WHERE a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)
),
{_CLASSES}
SELECT id AS doc_id, smallest AS class_id, n_links, id = smallest AS kept FROM classes
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM items
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x <> 0 FOR x IN vector])
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
{_CLASSES}
SELECT id AS vec_id, n_links, smallest AS component_id, id = smallest AS kept FROM classes
"""
