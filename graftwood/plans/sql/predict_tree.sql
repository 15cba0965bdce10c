-- with: pool_answers
SELECT flow_id, tree_no, node_pos, prediction FROM pool_answers
