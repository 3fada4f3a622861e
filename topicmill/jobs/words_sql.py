"""DuckDB reference queries for the ``words`` jobs."""

from topicmill.jobs.ingest_sql import MERGE_DICTIONARIES
from topicmill.jobs.inputs_sql import (
    GENERAL_STOP_WORDS,
    LINE_WORDS_CTE,
    TERM_WEIGHTS_CTE,
)

TOKENIZE_WHITESPACE = r"""
WITH trimmed AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\s\v]+$', '') AS kept
    FROM documents)
SELECT doc_id,
       if(kept = '' AND whole <> '', [], string_split_regex(lower(kept), '[\s\v]')) AS tokens,
       len(tokens) AS n_tokens
FROM trimmed
"""

TOKENIZE_WORDS = f"""
WITH {TERM_WEIGHTS_CTE}
SELECT line_no, terms, len(terms) AS n_occurrences FROM line_terms
"""

REMOVE_STOPWORDS = f"""
WITH {LINE_WORDS_CTE},
listed AS (
    SELECT *, (SELECT coalesce(list(word), []) FROM ({GENERAL_STOP_WORDS})) AS stop FROM line_words)
SELECT line_no, [word FOR word IN words IF NOT list_contains(stop, word)] AS kept,
       len(words) - len(kept) AS n_removed
FROM listed
"""

INDEX_TERMS = f"""
WITH lexicon AS ({MERGE_DICTIONARIES}),
starts AS (
    SELECT note_id, body, unnest(range(length(body))) AS start_pos
    FROM (SELECT DISTINCT note_id, body FROM travel_notes)),
ahead AS (
    SELECT note_id, start_pos,
           substr(body, start_pos + 1, (SELECT max(length(term)) FROM lexicon)) AS text
    FROM starts),
pieces AS (
    SELECT note_id, start_pos, unnest([text[: n + 1] FOR n IN range(length(text))]) AS term
    FROM ahead)
SELECT note_id, start_pos::INT AS start_pos, (start_pos + length(term))::INT AS end_pos, term
FROM pieces SEMI JOIN lexicon USING (term)
"""
