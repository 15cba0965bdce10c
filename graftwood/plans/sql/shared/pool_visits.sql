-- with: usable_flows
WITH RECURSIVE visit AS (
    SELECT flow_id, label, tree_no, node_pos, feature, threshold, prediction
    FROM usable_flows JOIN pool_nodes ON node_pos = 1
    UNION ALL
    SELECT visit.flow_id, visit.label, child.tree_no, child.node_pos, child.feature, child.threshold, child.prediction
    FROM visit
    JOIN (
        SELECT flow_id, unnest(range(80)) AS feature, unnest(features) AS value FROM usable_flows
    ) entry USING (flow_id, feature)
    JOIN pool_nodes child
      ON child.tree_no = visit.tree_no
     AND child.node_pos = 2 * visit.node_pos + (entry.value > visit.threshold)::INT
)
SELECT * FROM visit
