-- A sound tree has exactly the root and the children of its splits.
WITH wanted AS (
    SELECT DISTINCT run_id, tree_no, 1 AS node_pos FROM saved_nodes
    UNION ALL
    SELECT run_id, tree_no, unnest([2 * node_pos, 2 * node_pos + 1])
    FROM saved_nodes
    WHERE feature IS NOT NULL AND threshold IS NOT NULL
), unsound AS (
    SELECT run_id, tree_no
    FROM wanted FULL JOIN saved_nodes present USING (run_id, tree_no, node_pos)
    WHERE wanted.node_pos IS NULL OR present.node_pos IS NULL
)
SELECT * FROM saved_nodes ANTI JOIN unsound USING (run_id, tree_no)
