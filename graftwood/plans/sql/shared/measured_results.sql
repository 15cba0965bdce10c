-- with: staged_results
SELECT * FROM staged_results WHERE isfinite(accuracy)
