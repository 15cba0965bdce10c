-- with: answered_rows
SELECT *,
    if(predicted = 0, 0, true_positives / predicted) AS "precision",
    true_positives / support AS recall,
    (predicted - true_positives) / nullif(sum(support) OVER (PARTITION BY run_id, stage) - support, 0) AS fpr,
    2 * true_positives / (support + predicted) AS f1
FROM (
    SELECT run_id, stage, label, support, coalesce(predicted, 0) AS predicted, true_positives
    FROM (
        SELECT run_id, stage, label, count(*) AS support, count(*) FILTER (prediction = label) AS true_positives
        FROM answered_rows GROUP BY ALL
    )
    LEFT JOIN (
        SELECT run_id, stage, prediction AS label, count(*) AS predicted FROM answered_rows GROUP BY ALL
    ) USING (run_id, stage, label)
)
