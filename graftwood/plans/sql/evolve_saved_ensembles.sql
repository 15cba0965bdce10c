-- with: usable_flows, drawn_donors, grafted_nodes
WITH RECURSIVE node AS (
    SELECT run_id, tree_no, NULL::BIGINT AS parent_no, NULL::BIGINT AS donor_no,
        node_pos, feature, threshold, prediction
    FROM saved_nodes
    UNION ALL
    SELECT run_id, 1000000 + 2 * pos + (side = 'R')::INT, tree_no, donor_no, node_pos, feature, threshold, prediction
    FROM grafted_nodes JOIN drawn_donors USING (run_id, tree_no, side, donor_no)
), visit AS (
    SELECT flow_id, label, root.*
    FROM (SELECT DISTINCT run_id, flow_id FROM stage_predictions) held_out
    JOIN usable_flows USING (flow_id)
    JOIN node root ON root.run_id = held_out.run_id AND node_pos = 1
    UNION ALL
    SELECT visit.flow_id, visit.label, child.*
    FROM visit
    JOIN (
        SELECT flow_id, unnest(range(80)) AS feature, unnest(features) AS value FROM usable_flows
    ) entry USING (flow_id, feature)
    JOIN node child
      ON child.run_id = visit.run_id AND child.tree_no = visit.tree_no
     AND child.node_pos = 2 * visit.node_pos + (entry.value > visit.threshold)::INT
), graded AS (
    SELECT run_id, tree_no, parent_no, donor_no, count(*) FILTER (is_right) AS fitness
    FROM (
        SELECT run_id, tree_no, parent_no, donor_no, flow_id, arg_max(prediction = label, node_pos) AS is_right
        FROM visit GROUP BY ALL
    )
    GROUP BY ALL
), competing AS (
    SELECT tree.run_id, tree.tree_no,
        row_number() OVER (PARTITION BY tree.run_id ORDER BY tree.fitness DESC, tree.tree_no)::INT AS place,
        count(*) FILTER (tree.parent_no IS NULL) OVER (PARTITION BY tree.run_id) AS size
    FROM graded tree
    LEFT JOIN graded parent ON parent.run_id = tree.run_id AND parent.tree_no = tree.parent_no
    WHERE tree.parent_no IS NULL OR tree.fitness > parent.fitness
)
SELECT graded.*,
    CASE WHEN place IS NULL THEN 'refused' WHEN place <= size THEN 'survives' ELSE 'dropped' END AS fate, place
FROM graded LEFT JOIN competing USING (run_id, tree_no)
