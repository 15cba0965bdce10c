-- with: measured_results
WITH ending AS (
    SELECT run_id, last(accuracy ORDER BY generation, accuracy) AS accuracy
    FROM measured_results
    WHERE generation IS NOT NULL
    GROUP BY run_id
), setting AS (
    SELECT training_split, num_forests, num_trees, max_depth, impurity, count(*) AS n_runs,
        list(accuracy ORDER BY accuracy)[(count(*) + 1) // 2] AS typical_accuracy
    FROM ending JOIN experiment_runs USING (run_id)
    WHERE NOT isnan(training_split)
      AND num_forests IS NOT NULL AND num_trees IS NOT NULL AND max_depth IS NOT NULL AND impurity IS NOT NULL
    GROUP BY ALL
)
SELECT training_split,
    row_number() OVER (
        PARTITION BY training_split ORDER BY typical_accuracy DESC, num_forests, num_trees, max_depth, impurity
    )::INT AS place,
    num_forests, num_trees, max_depth, impurity, n_runs, typical_accuracy
FROM setting
QUALIFY place <= 3
