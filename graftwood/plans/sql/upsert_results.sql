-- with: block_values
WITH loaded AS (
    SELECT run_id, stage, max(accuracy) FILTER (isfinite(accuracy)) AS accuracy
    FROM run_results
    WHERE stage IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT * FROM block_values
    WHERE accuracy IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, stage ORDER BY written_at DESC, report_id DESC, block_no DESC) = 1
)
SELECT run_id, stage, coalesce(reported.accuracy, loaded.accuracy) AS accuracy, report_id,
    CASE WHEN report_id IS NULL THEN 'kept' WHEN loaded.run_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM loaded FULL JOIN reported USING (run_id, stage)
