-- with: usable_flows
WITH RECURSIVE visit AS (
    SELECT flow_id, label, root.*
    FROM (SELECT DISTINCT run_id, flow_id FROM stage_predictions) held_out
    JOIN usable_flows USING (flow_id)
    JOIN saved_nodes root ON root.run_id = held_out.run_id AND node_pos = 1
    UNION ALL
    SELECT visit.flow_id, visit.label, child.*
    FROM visit
    JOIN (
        SELECT flow_id, unnest(range(80)) AS feature, unnest(features) AS value FROM usable_flows
    ) entry USING (flow_id, feature)
    JOIN saved_nodes child
      ON child.run_id = visit.run_id AND child.tree_no = visit.tree_no
     AND child.node_pos = 2 * visit.node_pos + (entry.value > visit.threshold)::INT
), graded AS (
    SELECT run_id, tree_no, count(*) AS n_flows, count(*) FILTER (is_right) AS fitness
    FROM (SELECT run_id, tree_no, flow_id, arg_max(prediction = label, node_pos) AS is_right FROM visit GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, fitness / n_flows AS accuracy,
    row_number() OVER (PARTITION BY run_id ORDER BY fitness DESC, tree_no)::INT AS place
FROM graded
