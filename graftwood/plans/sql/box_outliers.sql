-- with: measured_results
SELECT run_id, stage, training_split, num_trees, num_forests, accuracy,
    quantile_cont(accuracy, 0.25) OVER box AS q1, quantile_cont(accuracy, 0.75) OVER box AS q3,
    if(accuracy < q1, 'low', 'high') AS side
FROM measured_results
WINDOW box AS (PARTITION BY training_split, num_trees, num_forests)
QUALIFY greatest(q1 - accuracy, accuracy - q3) > 1.5 * (q3 - q1) + 1e-12
