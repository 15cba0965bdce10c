SELECT tree_no, forest_no, feature IS NOT NULL AND threshold IS NOT NULL AS has_branches
FROM pool_nodes
WHERE node_pos = 1
