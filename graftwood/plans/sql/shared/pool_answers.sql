-- with: pool_visits
SELECT flow_id, label, tree_no, max(node_pos) AS node_pos, arg_max(prediction, node_pos) AS prediction
FROM pool_visits
GROUP BY ALL
