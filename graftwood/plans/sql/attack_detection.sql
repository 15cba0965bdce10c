-- with: answered_rows
SELECT run_id, stage,
    count(*) FILTER (label <> 0 AND prediction <> 0) AS caught,
    count(*) FILTER (label <> 0 AND prediction = 0) AS missed,
    count(*) FILTER (label = 0 AND prediction <> 0) AS false_alarms,
    count(*) FILTER (label = 0 AND prediction = 0) AS passed,
    caught / nullif(caught + missed, 0) AS detection_rate,
    false_alarms / nullif(false_alarms + passed, 0) AS false_alarm_rate
FROM answered_rows
GROUP BY run_id, stage
