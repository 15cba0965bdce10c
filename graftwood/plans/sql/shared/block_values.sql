-- with: block_lines
SELECT report_id, run_id, written_at, block_no, stage,
    first(value ORDER BY line_no) FILTER (caption = 'TrainingTime') AS train_seconds,
    first(value ORDER BY line_no) FILTER (caption = 'TestingTime') AS test_seconds,
    first(value ORDER BY line_no) FILTER (caption = 'Accuracy') AS accuracy,
    first(value ORDER BY line_no) FILTER (caption = 'WeightedPrecision') AS weighted_precision,
    first(value ORDER BY line_no) FILTER (caption = 'WeightedRecall') AS weighted_recall,
    first(value ORDER BY line_no) FILTER (caption = 'WeightedF1Score') AS weighted_f1,
    first(value ORDER BY line_no) FILTER (caption = 'WeightedFalsePositiveRate') AS weighted_fpr,
    bool_or(caption = 'WeightedFalsePositiveRate') AS is_finished
FROM block_lines
GROUP BY ALL
