"""DuckDB reference queries for the jobs in ``density``."""

from topicmill.jobs.inputs_sql import TERM_WEIGHTS_CTE, whole

NEIGHBORS_CTE = f"""
points AS (SELECT point_id, vec[1] AS x, vec[2] AS y FROM ({whole("plane_points", "point_id", 2)})),
near AS (
    SELECT a.point_id AS id_a, b.point_id AS id_b,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM points a JOIN points b ON b.x BETWEEN a.x - 0.25 AND a.x + 0.25
    WHERE distance <= 0.2)"""

RADIUS_PAIRS_POINTS = f"WITH {NEIGHBORS_CTE} SELECT * FROM near WHERE id_a < id_b"

DBSCAN_CORE_POINTS = f"""
WITH {NEIGHBORS_CTE}
SELECT id_a AS point_id, count(*) AS n_neighbors, count(*) >= 10 AS is_core FROM near GROUP BY id_a
"""

RADIUS_PAIRS_TFIDF = f"""
WITH {TERM_WEIGHTS_CTE},
bags AS (SELECT line_no, list((term, tf) ORDER BY term) AS bag FROM counts GROUP BY line_no),
points AS (
    SELECT * FROM (SELECT min(line_no) AS line_no, count(*) AS n FROM bags GROUP BY bag)
    JOIN weights USING (line_no))
SELECT a.line_no AS line_a, b.line_no AS line_b, a.n AS n_a, b.n AS n_b,
       sum(a.weight * b.weight) AS cosine
FROM points a JOIN points b ON a.term_id = b.term_id AND a.line_no < b.line_no
GROUP BY ALL HAVING round(cosine, 9) >= 0.875
"""
