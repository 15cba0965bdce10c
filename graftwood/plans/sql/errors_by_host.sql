-- with: answered_rows
SELECT host, count(*) AS n, count(DISTINCT flow_id) AS n_flows,
    count(*) FILTER (prediction <> logged.label) AS n_wrong,
    count(*) FILTER (logged.label = 0 AND prediction <> 0) AS false_alarms,
    count(*) FILTER (logged.label <> 0 AND prediction = 0) AS missed
FROM (SELECT * FROM answered_rows QUALIFY generation = max(generation) OVER (PARTITION BY run_id)) logged
LEFT JOIN labeled_flows USING (flow_id)
GROUP BY host
