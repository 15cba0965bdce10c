-- with: block_values
SELECT * FROM block_values
WHERE report_id IN (SELECT last(report_id ORDER BY written_at, report_id) FROM run_reports GROUP BY run_id)
QUALIFY row_number() OVER (PARTITION BY report_id, stage ORDER BY block_no DESC) = 1
