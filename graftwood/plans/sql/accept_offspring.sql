-- with: usable_flows, pool_trees, pool_fitness
WITH RECURSIVE parent AS (
    SELECT tree_no, fitness FROM pool_fitness JOIN pool_trees USING (tree_no) WHERE place <= 11 AND has_branches
), pair AS (
    SELECT parent.tree_no, donor.tree_no AS donor_no, unnest(['L', 'R']) AS side, parent.fitness AS parent_fitness
    FROM parent JOIN parent donor ON donor.tree_no <> parent.tree_no
), child_node AS (
    SELECT pair.tree_no, donor_no, side, node_pos, feature, threshold, prediction
    FROM pair
    JOIN pool_nodes node ON node.tree_no = if(bin(node_pos)[2] = if(side = 'L', '0', '1'), donor_no, pair.tree_no)
), visit AS (
    SELECT flow_id, label, child_node.* FROM usable_flows JOIN child_node ON node_pos = 1
    UNION ALL
    SELECT visit.flow_id, visit.label, below.*
    FROM visit
    JOIN (
        SELECT flow_id, unnest(range(80)) AS feature, unnest(features) AS value FROM usable_flows
    ) entry USING (flow_id, feature)
    JOIN child_node below
      ON below.tree_no = visit.tree_no AND below.donor_no = visit.donor_no AND below.side = visit.side
     AND below.node_pos = 2 * visit.node_pos + (entry.value > visit.threshold)::INT
), answer AS (
    SELECT tree_no, donor_no, side, flow_id, arg_max(prediction = label, node_pos) AS is_right FROM visit GROUP BY ALL
)
SELECT tree_no, donor_no, side, parent_fitness,
    count(*) FILTER (is_right) AS child_fitness, child_fitness > parent_fitness AS accepted
FROM pair LEFT JOIN answer USING (tree_no, donor_no, side)
GROUP BY tree_no, donor_no, side, parent_fitness
