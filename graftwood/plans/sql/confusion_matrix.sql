-- with: answered_rows
WITH class AS (SELECT DISTINCT run_id, stage, unnest([label, prediction]) AS number FROM answered_rows)
SELECT run_id, stage, label, prediction, count(flow_id) AS n
FROM (
    SELECT run_id, stage, actual.number AS label, predicted.number AS prediction
    FROM class actual JOIN class predicted USING (run_id, stage)
)
LEFT JOIN answered_rows USING (run_id, stage, label, prediction)
GROUP BY ALL
