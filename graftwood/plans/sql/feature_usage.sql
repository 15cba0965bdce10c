SELECT number::INT AS feature, count(node_pos) AS n_splits, count(*) FILTER (node_pos = 1) AS n_roots,
    count(DISTINCT (run_id, tree_no)) FILTER (run_id IS NOT NULL) AS n_trees, count(DISTINCT run_id) AS n_runs,
    avg(length(bin(node_pos)) - 1) AS mean_depth, min(threshold) AS min_threshold, max(threshold) AS max_threshold
FROM range(80) features(number)
LEFT JOIN saved_nodes ON feature = number AND threshold IS NOT NULL
GROUP BY number
