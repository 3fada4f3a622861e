"""DuckDB reference queries for the jobs in ``features``."""

from topicmill.jobs.inputs_sql import LINE_WORDS_CTE, TERM_WEIGHTS_CTE, term_hashes
from topicmill.jobs.words_sql import TOKENIZE_WHITESPACE

BUCKET_COUNTS_CTE = f"""
{TERM_WEIGHTS_CTE},
hashes AS ({term_hashes("counts")}),
buckets AS (
    SELECT line_no, ((hash % 2000 + 2000) % 2000)::INT AS bucket_id, sum(tf)::BIGINT AS tf
    FROM counts JOIN hashes USING (term) GROUP BY ALL)"""

VOCABULARY = (
    f"WITH {TERM_WEIGHTS_CTE} SELECT term, term_id, df, n_occurrences FROM terms"
)

TERM_COUNTS = f"WITH {TERM_WEIGHTS_CTE} SELECT line_no, term, tf FROM counts"

TFIDF_WEIGHTS = f"WITH {TERM_WEIGHTS_CTE} SELECT line_no, term, weight FROM weights"

CORPUS_SHAPE = f"""
WITH {TERM_WEIGHTS_CTE}
SELECT count(*) AS n_lines, count(*) FILTER (len(terms) = 0) AS n_termless,
       (SELECT count(DISTINCT term) FROM counts) AS n_terms,
       coalesce(sum(len(terms)), 0)::BIGINT AS n_occurrences,
       (SELECT count(*) FROM counts) AS n_nonzero
FROM line_terms
"""

TFIDF_SPARSE_VECTORS = f"""
WITH {TERM_WEIGHTS_CTE},
vectors AS (
    SELECT line_no, list(term_id ORDER BY term_id) AS ids, list(weight ORDER BY term_id) AS scaled
    FROM weights GROUP BY line_no)
SELECT line_no, (SELECT count(*) FROM terms) AS n_dims,
       coalesce(ids, []) AS term_ids, coalesce(scaled, []) AS weights
FROM review_tokens LEFT JOIN vectors USING (line_no)
"""

EXPORT_WEIGHT_MATRIX = f"""
WITH {TERM_WEIGHTS_CTE}
SELECT line_no, count(weight) AS n_terms, coalesce(sum(weight), 0) AS weight_sum,
       first(term_id ORDER BY round(weight, 9) DESC, term_id) AS top_term_id,
       first(term ORDER BY round(weight, 9) DESC, term_id) AS top_term
FROM review_tokens LEFT JOIN weights USING (line_no) GROUP BY line_no
"""

HASHED_TERM_COUNTS = (
    f"WITH {BUCKET_COUNTS_CTE} SELECT line_no, bucket_id, tf FROM buckets"
)

IDF_FIT = f"""
WITH {BUCKET_COUNTS_CTE},
fitted AS (
    SELECT bucket_id::INT AS bucket_id, count(line_no) AS df,
           (SELECT count(*) FROM review_tokens) AS n_lines
    FROM range(2000) AS every(bucket_id) LEFT JOIN buckets USING (bucket_id) GROUP BY 1)
SELECT *, ln((1 + n_lines) / (1 + df)) AS idf FROM fitted
"""

IDF_APPLY = f"""
WITH {BUCKET_COUNTS_CTE},
labelled AS (
    SELECT line_no FROM review_tokens JOIN review_labels USING (line_no)
    WHERE topic_label IS NOT NULL),
fitted AS (SELECT bucket_id, count(*) AS df FROM buckets JOIN labelled USING (line_no) GROUP BY 1)
SELECT line_no, bucket_id, tf,
       tf * ln((1 + (SELECT count(*) FROM labelled)) / (1 + coalesce(df, 0))) AS weight
FROM buckets LEFT JOIN fitted USING (bucket_id)
"""

SENTENCE_HASHED_TFIDF = f"""
WITH tokens AS (SELECT doc_id, unnest(tokens) AS term FROM ({TOKENIZE_WHITESPACE})),
hashes AS ({term_hashes("tokens")}),
buckets AS (
    SELECT doc_id, ((hash % 2000 + 2000) % 2000)::INT AS bucket_id, count(*) AS tf
    FROM tokens JOIN hashes USING (term) GROUP BY ALL)
SELECT doc_id, bucket_id, lang, tf,
       tf * ln((1 + (SELECT count(*) FROM documents))
               / (1 + count(*) OVER (PARTITION BY bucket_id))) AS weight
FROM buckets JOIN documents USING (doc_id)
"""

HASH_WIDTH_PROFILE = f"""
WITH {BUCKET_COUNTS_CTE},
widths AS (SELECT unnest([2000, 20000, 200000, 2000000]) AS n_buckets),
placed AS (
    SELECT hash, n_occurrences, unnest((SELECT list(n_buckets) FROM widths)) AS n_buckets
    FROM terms JOIN hashes USING (term)),
used AS (
    SELECT n_buckets, count(*) AS n_terms, sum(n_occurrences) AS n
    FROM placed GROUP BY n_buckets, (hash % n_buckets + n_buckets) % n_buckets)
SELECT n_buckets, count(n_terms) AS n_used,
       sum(if(n_terms > 1, n_terms, 0))::BIGINT AS n_colliding_terms,
       sum(if(n_terms > 1, n, 0))::BIGINT AS n_colliding_occurrences,
       coalesce(max(n_terms), 0) AS max_terms
FROM widths LEFT JOIN used USING (n_buckets) GROUP BY n_buckets
"""

CONTEXT_WINDOWS = f"""
WITH {LINE_WORDS_CTE},
kept AS (
    SELECT * FROM (
        SELECT line_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM line_words)
    QUALIFY count(*) OVER (PARTITION BY word) >= 3)
SELECT line_no, (row_number() OVER line - 1)::INT AS word_pos, word,
       coalesce(list(word) OVER (line ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), []) AS left_words,
       coalesce(list(word) OVER (line ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING), []) AS right_words
FROM kept WINDOW line AS (PARTITION BY line_no ORDER BY place)
"""
