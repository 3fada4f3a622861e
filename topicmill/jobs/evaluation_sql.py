"""DuckDB reference queries for the jobs in ``evaluation``."""

from topicmill.jobs.inputs_sql import CONTINGENCY_CTE

RUN_CONTINGENCY_CTE = """
placed AS (
    SELECT file_name, run_name, min(prediction) AS prediction
    FROM run_predictions WHERE prediction IS NOT NULL GROUP BY ALL),
cells AS (
    SELECT a.run_name, b.run_name AS other_run, a.prediction AS class_name, b.prediction,
           count(*) AS n
    FROM placed a JOIN placed b ON a.file_name = b.file_name AND a.run_name <> b.run_name
    GROUP BY ALL)"""


def _scores_cte(group_by: str) -> str:
    """Build CTEs for clustering metrics over ``cells``; ``a`` is class size, ``b`` cluster size."""
    return f"""
margins AS (
    SELECT *, sum(n::DOUBLE) OVER (PARTITION BY {group_by}, class_name) AS a,
           sum(n::DOUBLE) OVER (PARTITION BY {group_by}, prediction) AS b,
           sum(n::DOUBLE) OVER (PARTITION BY {group_by}) AS t
    FROM cells),
sums AS (
    SELECT {group_by}, t, sum(n / t * ln(t * n / (a * b))) AS mutual_info,
           -sum(n / t * ln(a / t)) AS class_entropy, -sum(n / t * ln(b / t)) AS cluster_entropy,
           sum(n * (n - 1) / 2) AS both_pairs,
           sum(n * (a - 1) / 2) AS class_pairs, sum(n * (b - 1) / 2) AS cluster_pairs
    FROM margins GROUP BY ALL),
scores AS (
    SELECT *, if(class_entropy = 0, 1, mutual_info / class_entropy) AS homogeneity,
           if(cluster_entropy = 0, 1, mutual_info / cluster_entropy) AS completeness,
           if(homogeneity + completeness = 0, 0,
              2 * homogeneity * completeness / (homogeneity + completeness)) AS v_measure,
           class_pairs * cluster_pairs / (t * (t - 1) / 2) AS chance,
           (class_pairs + cluster_pairs) / 2 - chance AS room,
           if(t = 1 OR room = 0, 1, (both_pairs - chance) / room) AS adjusted_rand
    FROM sums)"""


CONTINGENCY = f"""
WITH {CONTINGENCY_CTE}, {_scores_cte("run_name")}
SELECT run_name, class_name, prediction,
       (dense_rank() OVER (PARTITION BY run_name ORDER BY class_name) - 1)::INT AS class_index,
       n AS n_docs, a::BIGINT AS class_total, b::BIGINT AS cluster_total
FROM margins
"""

PREDICTION_ACCURACY_REPORT = f"""
WITH {CONTINGENCY_CTE}
SELECT run_name, class_name, sum(n)::BIGINT AS total, max(n) AS correct,
       100 * max(n) / sum(n) AS accuracy_pct,
       100 * sum(max(n)) OVER run / sum(sum(n)) OVER run AS overall_accuracy_pct
FROM cells GROUP BY run_name, class_name WINDOW run AS (PARTITION BY run_name)
"""

CLUSTER_MAJORITY_CLASS = f"""
WITH {CONTINGENCY_CTE}
SELECT run_name, prediction, sum(n)::BIGINT AS n_docs, count(*) AS n_classes,
       first(class_name ORDER BY n DESC, class_name) AS majority_class,
       100 * max(n) / sum(n) AS purity_pct,
       100 * sum(max(n)) OVER run / sum(sum(n)) OVER run AS run_purity_pct
FROM cells GROUP BY run_name, prediction WINDOW run AS (PARTITION BY run_name)
"""

CLUSTER_COUNT = """
WITH sizes AS (SELECT run_name, prediction, count(*) AS n FROM run_predictions GROUP BY ALL)
SELECT run_name, sum(n)::BIGINT AS n_rows,
       sum(if(prediction IS NULL, n, 0))::BIGINT AS n_unassigned,
       sum(if(prediction = -1, n, 0))::BIGINT AS n_noise,
       count(*) FILTER (prediction <> -1) AS n_clusters,
       min(n) FILTER (prediction <> -1) AS smallest_cluster,
       max(n) FILTER (prediction <> -1) AS largest_cluster
FROM sizes GROUP BY run_name
"""

V_MEASURE = f"""
WITH {CONTINGENCY_CTE}, {_scores_cte("run_name")}
SELECT run_name, mutual_info, homogeneity, completeness, v_measure FROM scores
"""

ADJUSTED_RAND = f"""
WITH {CONTINGENCY_CTE}, {_scores_cte("run_name")}
SELECT run_name, t::BIGINT AS n_docs, adjusted_rand FROM scores
"""

ADJUSTED_MUTUAL_INFO = f"""
WITH {CONTINGENCY_CTE}, {_scores_cte("run_name")},
possible AS (
    SELECT run_name, a, b, t,
           unnest(range(greatest(1, a + b - t)::BIGINT, least(a, b)::BIGINT + 1)) AS n
    FROM (SELECT DISTINCT run_name, class_name, a, t FROM margins)
    JOIN (SELECT DISTINCT run_name, prediction, b FROM margins) USING (run_name)),
expected AS (
    SELECT run_name, sum(n / t * ln(t * n / (a * b)) * exp(
        lgamma(a + 1) + lgamma(b + 1) + lgamma(t - a + 1) + lgamma(t - b + 1) - lgamma(t + 1)
        - lgamma(n + 1) - lgamma(a - n + 1) - lgamma(b - n + 1) - lgamma(t - a - b + n + 1))) AS e
    FROM possible GROUP BY run_name)
SELECT run_name, mutual_info, e AS expected_mutual_info,
       if(class_entropy + cluster_entropy = 0 OR class_pairs + cluster_pairs = 0, 1,
          (mutual_info - e) / (greatest(class_entropy, cluster_entropy) - e))
       AS adjusted_mutual_info
FROM scores JOIN expected USING (run_name)
"""

RUN_AGREEMENT = f"""
WITH {RUN_CONTINGENCY_CTE}, {_scores_cte("run_name, other_run")}
SELECT run_name AS run_a, other_run AS run_b, t::BIGINT AS n_files, adjusted_rand, v_measure
FROM scores WHERE run_name < other_run
"""

CLUSTER_NESTING = f"""
WITH {RUN_CONTINGENCY_CTE}
SELECT run_name, other_run, class_name AS prediction, sum(n)::BIGINT AS n_files,
       first(cells.prediction ORDER BY n DESC, cells.prediction) AS parent_prediction,
       max(n) AS n_shared, 100 * max(n) / sum(n) AS shared_pct
FROM cells GROUP BY run_name, other_run, class_name
"""
