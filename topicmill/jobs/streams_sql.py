"""DuckDB reference queries for the results of the ``streams`` jobs once all input is processed."""

from topicmill.jobs.inputs_sql import ASSIGNMENTS_CTE, CONTINGENCY_CTE, TERM_WEIGHTS_CTE

STREAM_DOCUMENT_FREQUENCY = (
    f"WITH {TERM_WEIGHTS_CTE} SELECT term, df, n_lines, idf FROM terms"
)

STREAM_ASSIGN_VECTORS = f"""
WITH {ASSIGNMENTS_CTE},
coordinates AS (
    SELECT center_id, dim, avg(x) AS x, count(*) AS n_docs, avg(sq_distance) AS mean_sq_distance
    FROM (SELECT *, unnest(vec) AS x, unnest(range(100)) AS dim FROM assigned)
    GROUP BY center_id, dim)
SELECT center_id, coalesce(max(n_docs), 0) AS n_docs, max(mean_sq_distance) AS mean_sq_distance,
       sqrt(sum((x - vec[dim + 1]) ** 2)) AS drift
FROM centers LEFT JOIN coordinates USING (center_id) GROUP BY center_id
"""

STREAM_CLASS_ACCURACY = f"""
WITH {CONTINGENCY_CTE}
SELECT run_name, class_name, sum(n)::BIGINT AS total,
       first(prediction ORDER BY n DESC, prediction) AS top_prediction, max(n) AS correct,
       100 * max(n) / sum(n) AS accuracy_pct
FROM cells GROUP BY run_name, class_name
"""
