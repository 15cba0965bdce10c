-- with: answered_rows, class_scores, stage_scores
WITH cell AS (
    SELECT run_id, stage, label, prediction, count(flow_id) AS n
    FROM (
        SELECT run_id, stage, actual.label, predicted.label AS prediction
        FROM class_scores actual JOIN class_scores predicted USING (run_id, stage)
    )
    LEFT JOIN answered_rows USING (run_id, stage, label, prediction)
    GROUP BY ALL
), line(run_id, stage, section, item, caption, value) AS (
    SELECT run_id, stage, unnest([1, 2]), 0,
        unnest(['Name=' || stage, 'Confusion matrix (predicted classes are in columns):']), NULL::DOUBLE
    FROM stage_scores
    UNION ALL
    SELECT run_id, stage, 3, label, string_agg(n, ' ' ORDER BY prediction), NULL FROM cell GROUP BY run_id, stage, label
    UNION ALL
    SELECT run_id, stage, unnest([5, 6, 7, 8]), label,
        unnest(['Precision', 'Recall', 'FPR', 'F1-Score']) || '(' || label || '.0)=',
        unnest(["precision", recall, fpr, f1])
    FROM class_scores
    UNION ALL
    SELECT run_id, stage, unnest([4, 9, 10, 11, 12]), 0,
        unnest(['Accuracy', 'WeightedPrecision', 'WeightedRecall', 'WeightedF1Score', 'WeightedFalsePositiveRate'])
            || '=',
        unnest([accuracy, weighted_precision, weighted_recall, weighted_f1, weighted_fpr])
    FROM stage_scores
)
SELECT run_id, stage, row_number() OVER (PARTITION BY run_id, stage ORDER BY section, item)::INT AS line_no,
    caption, value
FROM line
