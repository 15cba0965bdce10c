WITH RECURSIVE path AS (
    SELECT *, '' AS turns, []::INT[] AS path_features, []::DOUBLE[] AS path_thresholds
    FROM saved_nodes
    WHERE node_pos = 1
    UNION ALL
    SELECT child.*, turns || if(child.node_pos % 2 = 0, 'L', 'R'),
        list_append(path_features, path.feature), list_append(path_thresholds, path.threshold)
    FROM path
    JOIN saved_nodes child
      ON child.run_id = path.run_id AND child.tree_no = path.tree_no AND child.node_pos // 2 = path.node_pos
    WHERE path.feature IS NOT NULL AND path.threshold IS NOT NULL
)
SELECT run_id, tree_no, node_pos, length(turns)::INT AS depth, turns, path_features, path_thresholds, prediction
FROM path
WHERE feature IS NULL OR threshold IS NULL
