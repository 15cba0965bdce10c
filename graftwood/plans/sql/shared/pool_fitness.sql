-- with: pool_trees, pool_answers
SELECT *, fitness / nullif(n_flows, 0) AS accuracy, row_number() OVER (ORDER BY fitness DESC, tree_no)::INT AS place
FROM (
    SELECT tree_no, forest_no, count(flow_id) AS n_flows, count(*) FILTER (prediction = label) AS fitness
    FROM pool_trees LEFT JOIN pool_answers USING (tree_no)
    GROUP BY ALL
)
