-- with: block_values
SELECT latest.run_id, n_reports, latest.report_id, count(accuracy)::INT AS n_scored,
    arg_max(stage, block_no) AS last_stage, arg_max(accuracy, block_no) AS last_accuracy,
    max(accuracy) AS best_accuracy
FROM (
    SELECT run_id, count(*) AS n_reports, last(report_id ORDER BY written_at, report_id) AS report_id
    FROM run_reports
    GROUP BY run_id
) latest
LEFT JOIN block_values block ON block.report_id = latest.report_id AND accuracy IS NOT NULL
GROUP BY ALL
