-- with: class_scores
SELECT run_id, stage, sum(support)::BIGINT AS n, count(*)::INT AS n_classes,
    sum(true_positives) / sum(support) AS accuracy,
    sum("precision" * support) / sum(support) AS weighted_precision,
    sum(recall * support) / sum(support) AS weighted_recall,
    sum(f1 * support) / sum(support) AS weighted_f1,
    sum(fpr * support) / sum(support) AS weighted_fpr
FROM class_scores
GROUP BY ALL
