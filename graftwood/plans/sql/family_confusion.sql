-- with: answered_rows
SELECT *, n / sum(n) OVER (PARTITION BY stage, actual_family) AS share
FROM (
    SELECT stage, actual.family AS actual_family, predicted.family AS predicted_family, count(*) AS n,
        count(*) FILTER (prediction <> logged.label) AS n_wrong, count(DISTINCT run_id) AS n_runs
    FROM answered_rows logged
    LEFT JOIN traffic_classes actual ON actual.label = logged.label
    LEFT JOIN traffic_classes predicted ON predicted.label = logged.prediction
    GROUP BY ALL
)
