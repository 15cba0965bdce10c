-- with: pool_trees, pool_answers
SELECT tree_a, tree_b,
    count(*) FILTER (says_a = says_b) AS agree,
    count(*) FILTER (says_a = label AND says_b = label) AS both_right,
    count(*) FILTER (says_a <> label AND says_b <> label) AS both_wrong,
    count(*) FILTER (says_a <> says_b) / nullif(count(label), 0) AS disagreement
FROM (SELECT a.tree_no AS tree_a, b.tree_no AS tree_b FROM pool_trees a JOIN pool_trees b ON a.tree_no < b.tree_no)
LEFT JOIN (
    SELECT a.tree_no AS tree_a, b.tree_no AS tree_b, a.prediction AS says_a, b.prediction AS says_b, a.label
    FROM pool_answers a JOIN pool_answers b ON a.flow_id = b.flow_id AND a.tree_no < b.tree_no
) USING (tree_a, tree_b)
GROUP BY ALL
