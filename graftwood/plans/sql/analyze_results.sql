-- with: measured_results
WITH shown(chart, training_split, stage_label, num_trees, num_forests, accuracy) AS (
    SELECT 'by_config', training_split, NULL, num_trees, num_forests, accuracy FROM measured_results
    UNION ALL
    SELECT 'by_stage', NULL, stage_label, NULL, NULL, accuracy FROM measured_results WHERE stage_label IS NOT NULL
    UNION ALL
    SELECT 'forests_by_stage', training_split, stage_label, NULL, num_forests, accuracy
    FROM measured_results WHERE stage_label IS NOT NULL
    UNION ALL
    SELECT 'forests_before_after', training_split, stage_label, NULL, num_forests, accuracy
    FROM measured_results WHERE stage_label IN ('BTSM', 'G15')
    UNION ALL
    SELECT 'trees_by_stage', training_split, stage_label, num_trees, NULL, accuracy
    FROM measured_results WHERE stage_label IN ('BTSM', 'G1', 'G2', 'G14', 'G15')
), point AS (
    SELECT *, quantile_cont(accuracy, [0.25, 0.5, 0.75])
        OVER (PARTITION BY chart, training_split, stage_label, num_trees, num_forests) AS q
    FROM shown
)
SELECT chart, training_split, stage_label, num_trees, num_forests, count(*) AS n,
    least(q[1], min(accuracy) FILTER (NOT is_outlier)) AS whisker_lo, q[1] AS q1, q[2] AS median, q[3] AS q3,
    greatest(q[3], max(accuracy) FILTER (NOT is_outlier)) AS whisker_hi, count(*) FILTER (is_outlier) AS n_outliers
FROM (SELECT *, greatest(q[1] - accuracy, accuracy - q[3]) > 1.5 * (q[3] - q[1]) + 1e-12 AS is_outlier FROM point)
GROUP BY chart, training_split, stage_label, num_trees, num_forests, q
