"""DuckDB reference queries for the jobs in ``labels``."""

from topicmill.jobs.inputs_sql import (
    GENERAL_STOP_WORDS,
    ONE_LINE_BODY,
    TERM_WEIGHTS_CTE,
)

LABELLED_TEXTS_CTE = f"""
texts AS (
    SELECT line_no, topic_label, {ONE_LINE_BODY} AS body
    FROM review_texts JOIN review_labels USING (line_no) WHERE topic_label IS NOT NULL)"""

CENTERS_CTE = f"""
{TERM_WEIGHTS_CTE},
members AS (
    SELECT line_no, topic_label, count(*) OVER (PARTITION BY topic_label) AS n_lines
    FROM review_tokens JOIN review_labels USING (line_no) WHERE topic_label IS NOT NULL),
centers AS (
    SELECT topic_label, term, sum(weight) / n_lines AS mean_weight, n_lines, count(*) AS n_holding
    FROM weights JOIN members USING (line_no) GROUP BY topic_label, term, n_lines)"""

LABEL_REPORT = f"""
WITH {LABELLED_TEXTS_CTE}
SELECT line_no, row_number() OVER (ORDER BY line_no) AS report_pos, topic_label, body FROM texts
"""

LABEL_REPORT_SORTED = f"""
WITH {LABELLED_TEXTS_CTE}
SELECT line_no, row_number() OVER (ORDER BY topic_label, line_no) AS report_pos, topic_label, body
FROM texts
"""

LABEL_PREVIEW = f"""
WITH {LABELLED_TEXTS_CTE}
SELECT topic_label, (row_number() OVER (topic ORDER BY line_no))::INT AS preview_pos, line_no, body,
       count(*) OVER topic AS n_lines
FROM texts WINDOW topic AS (PARTITION BY topic_label) QUALIFY preview_pos <= 3
"""

LABEL_CENTROIDS = (
    f"WITH {CENTERS_CTE} SELECT topic_label, term, mean_weight, n_lines FROM centers"
)

LABEL_KEYWORDS = f"""
WITH {CENTERS_CTE}
SELECT topic_label, (row_number() OVER heaviest)::INT AS term_rank, term, mean_weight, n_holding
FROM centers WHERE term NOT IN (SELECT lower(word) FROM ({GENERAL_STOP_WORDS}))
WINDOW heaviest AS (PARTITION BY topic_label ORDER BY round(mean_weight, 9) DESC, term)
QUALIFY term_rank <= 10
"""

LABEL_EXEMPLARS = f"""
WITH {CENTERS_CTE},
directions AS (
    SELECT topic_label, term,
           mean_weight / sqrt(sum(mean_weight ** 2) OVER (PARTITION BY topic_label)) AS direction
    FROM centers),
cosines AS (
    SELECT topic_label, line_no, sum(weight * direction) AS cosine
    FROM weights JOIN members USING (line_no) JOIN directions USING (topic_label, term)
    GROUP BY ALL)
SELECT topic_label, (row_number() OVER nearest)::INT AS exemplar_rank, line_no, cosine,
       {ONE_LINE_BODY} AS body
FROM cosines JOIN review_texts USING (line_no)
WINDOW nearest AS (PARTITION BY topic_label ORDER BY round(cosine, 9) DESC, line_no)
QUALIFY exemplar_rank <= 3
"""

TOPIC_CORPUS_EXPORT = f"""
SELECT topic_label, count(*) AS n_lines, sum(length({ONE_LINE_BODY}))::BIGINT AS n_chars,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM review_texts LEFT JOIN review_labels USING (line_no) GROUP BY topic_label
"""
