-- with: measured_results
SELECT algo, row_number() OVER (PARTITION BY algo ORDER BY forest NULLS LAST, generation, run_id, accuracy) AS point_no,
    stage_label, run_id, accuracy
FROM measured_results
WHERE stage_label IS NOT NULL
