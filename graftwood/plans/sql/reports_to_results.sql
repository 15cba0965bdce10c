-- with: latest_blocks
SELECT run_id, stage, algo, num_trees, num_forests, training_split, train_seconds, test_seconds,
    accuracy, weighted_precision, weighted_recall, weighted_f1, weighted_fpr
FROM latest_blocks LEFT JOIN experiment_runs USING (run_id)
