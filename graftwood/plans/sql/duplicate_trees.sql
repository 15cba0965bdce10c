WITH tree AS (
    SELECT run_id, tree_no, list((node_pos, feature, threshold, prediction) ORDER BY node_pos) AS nodes
    FROM saved_nodes
    GROUP BY ALL
    HAVING min(node_pos) = 1
)
SELECT run_id, tree_no, min(tree_no) OVER copies AS first_copy, count(*) OVER copies AS n_copies, n_distinct
FROM tree JOIN (SELECT run_id, count(DISTINCT nodes) AS n_distinct FROM tree GROUP BY ALL) USING (run_id)
WINDOW copies AS (PARTITION BY run_id, nodes)
