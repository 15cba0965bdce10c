-- with: class_scores, stage_scores
SELECT run_id, stage, n, accuracy, weighted_f1, first(label ORDER BY recall, label) AS worst_label
FROM stage_scores JOIN class_scores USING (run_id, stage)
GROUP BY ALL
