-- with: pool_trees, pool_answers
SELECT *, votes = lead(votes, 1, 0) OVER most AS tied
FROM (
    SELECT flow_id, forest_no, label, prediction, count(*)::INT AS votes
    FROM pool_answers JOIN pool_trees USING (tree_no)
    GROUP BY ALL
)
WINDOW most AS (PARTITION BY flow_id, forest_no ORDER BY votes DESC, prediction)
QUALIFY row_number() OVER most = 1
