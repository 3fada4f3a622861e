"""DuckDB reference queries for the ``vectors`` jobs."""

from topicmill.jobs.inputs_sql import ASSIGNMENTS_CTE

STANDARDIZE_VECTORS = f"""
WITH {ASSIGNMENTS_CTE},
cells AS (SELECT doc_id, unnest(vec) AS x, unnest(range(100)) AS dim FROM vectors),
scaled AS (
    SELECT doc_id, dim,
           if(min(x) OVER same = max(x) OVER same, 0,
              (x - avg(x) OVER same) / stddev_pop(x) OVER same) AS z
    FROM cells WINDOW same AS (PARTITION BY dim))
SELECT doc_id, list(z ORDER BY dim) AS scaled FROM scaled GROUP BY doc_id
"""

KMEANS_ASSIGN = (
    f"WITH {ASSIGNMENTS_CTE} SELECT doc_id, center_id, sq_distance FROM assigned"
)

KMEANS_COST = f"""
WITH {ASSIGNMENTS_CTE},
costs AS (
    SELECT center_id, count(doc_id) AS n_docs, coalesce(sum(sq_distance), 0) AS cost
    FROM centers LEFT JOIN assigned USING (center_id) GROUP BY center_id)
SELECT *, sum(cost) OVER () AS total_cost FROM costs
"""
