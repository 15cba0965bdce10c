-- with: usable_flows, checked_lines
WITH RECURSIVE own_visit AS (
    SELECT flow_id, label, root.*
    FROM (SELECT DISTINCT run_id, flow_id FROM stage_predictions) held_out
    JOIN usable_flows USING (flow_id)
    JOIN saved_nodes root ON root.run_id = held_out.run_id AND node_pos = 1
    UNION ALL
    SELECT visit.flow_id, visit.label, child.*
    FROM own_visit visit
    JOIN (
        SELECT flow_id, unnest(range(80)) AS feature, unnest(features) AS value FROM usable_flows
    ) entry USING (flow_id, feature)
    JOIN saved_nodes child
      ON child.run_id = visit.run_id AND child.tree_no = visit.tree_no
     AND child.node_pos = 2 * visit.node_pos + (entry.value > visit.threshold)::INT
), own_answers AS MATERIALIZED (
    SELECT run_id, tree_no, flow_id, label, arg_max(prediction, node_pos) AS prediction FROM own_visit GROUP BY ALL
), weights AS MATERIALIZED (
    SELECT run_id, tree_no, count(*) FILTER (prediction = label) AS weight FROM own_answers GROUP BY ALL
), own_votes AS (
    SELECT run_id, flow_id, label, first(prediction ORDER BY weight DESC, prediction) AS prediction
    FROM (
        SELECT run_id, flow_id, label, prediction, sum(weight) AS weight
        FROM own_answers JOIN weights USING (run_id, tree_no)
        GROUP BY ALL
    )
    GROUP BY ALL
), chosen AS MATERIALIZED (
    SELECT training_split, run_id, own_accuracy
    FROM (
        SELECT run_id, count(*) AS n_flows, count(*) FILTER (prediction = label) / count(*) AS own_accuracy
        FROM own_votes
        GROUP BY ALL
    )
    JOIN experiment_runs USING (run_id)
    WHERE isfinite(training_split)
    QUALIFY row_number() OVER (PARTITION BY training_split ORDER BY own_accuracy DESC, n_flows DESC, run_id) = 1
), examples AS MATERIALIZED (
    SELECT file_name, line_no, features, label FROM checked_lines WHERE verdict = 'valid'
), visit AS (
    SELECT file_name, line_no, label, root.*
    FROM examples, (SELECT * FROM saved_nodes SEMI JOIN chosen USING (run_id) WHERE node_pos = 1) root
    UNION ALL
    SELECT visit.file_name, visit.line_no, visit.label, child.*
    FROM visit
    JOIN (
        SELECT file_name, line_no, unnest(range(80)) AS feature, unnest(features) AS value FROM examples
    ) entry USING (file_name, line_no, feature)
    JOIN saved_nodes child
      ON child.run_id = visit.run_id AND child.tree_no = visit.tree_no
     AND child.node_pos = 2 * visit.node_pos + (entry.value > visit.threshold)::INT
), votes AS MATERIALIZED (
    SELECT run_id, file_name, line_no, label, first(prediction ORDER BY weight DESC, prediction) AS prediction
    FROM (
        SELECT run_id, file_name, line_no, label, prediction, sum(weight) AS weight
        FROM (
            SELECT run_id, tree_no, file_name, line_no, label, arg_max(prediction, node_pos) AS prediction
            FROM visit
            GROUP BY ALL
        )
        JOIN weights USING (run_id, tree_no)
        GROUP BY ALL
    )
    GROUP BY ALL
), classes AS (
    SELECT *, sum(support) OVER (PARTITION BY run_id, file_name) AS total
    FROM (
        SELECT run_id, file_name, label, count(*) AS support, count(*) FILTER (prediction = label) AS hits
        FROM votes
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT run_id, file_name, prediction AS label, count(*) AS predicted FROM votes GROUP BY ALL
    ) USING (run_id, file_name, label)
)
SELECT training_split, file_name, run_id, own_accuracy, sum(support)::BIGINT AS n_lines,
    sum(hits) / sum(support) AS accuracy,
    sum(coalesce(hits / predicted, 0) * support) / sum(support) AS weighted_precision,
    sum(hits) / sum(support) AS weighted_recall,
    sum(2 * hits / (support + coalesce(predicted, 0)) * support) / sum(support) AS weighted_f1,
    sum((coalesce(predicted, 0) - hits) / nullif(total - support, 0) * support) / sum(support) AS weighted_fpr
FROM classes JOIN chosen USING (run_id)
GROUP BY ALL
