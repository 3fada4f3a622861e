"""Reference DuckDB SQL implementations of selected jobs, used for expected results in tests."""

REPEATED_PHRASE_REMOVAL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS place,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS phrase
    FROM docs
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS n
    FROM benchmark WHERE n > 0
), item_windows AS (
    SELECT item_id, unnest(
        [array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]
    ) AS phrase
    FROM items
), doc_windows AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS place, unnest(
        [array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]
    ) AS phrase
    FROM (SELECT doc_id, words, unnest((SELECT list(DISTINCT n) FROM items)) AS n FROM docs)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + n)) AS place
        FROM doc_windows JOIN item_windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(list_count(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
