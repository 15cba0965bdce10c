-- with: pool_visits, pool_answers
SELECT tree_no, node_pos, count(is_right) AS reached,
    count(*) FILTER (fits_here) AS right_here, count(*) FILTER (is_right) AS right_below
FROM pool_nodes
LEFT JOIN (
    SELECT tree_no, visit.node_pos, visit.prediction = visit.label AS fits_here,
        answer.prediction = answer.label AS is_right
    FROM pool_visits visit JOIN pool_answers answer USING (flow_id, tree_no)
) USING (tree_no, node_pos)
GROUP BY ALL
