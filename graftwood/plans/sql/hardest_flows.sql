WITH attempt AS (
    SELECT flow_id, flow.label, host, run_id, bool_or(prediction = flow.label) AS solved
    FROM stage_predictions JOIN labeled_flows flow USING (flow_id)
    WHERE prediction IS NOT NULL AND flow.label BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY failed_runs DESC, n_runs, flow_id)::INT AS place,
    flow_id, host, n_runs, failed_runs
FROM (
    SELECT flow_id, label, host, count(*) AS n_runs, count(*) FILTER (NOT solved) AS failed_runs
    FROM attempt GROUP BY ALL
)
WHERE failed_runs > 0
QUALIFY place <= 20
