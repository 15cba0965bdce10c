-- with: measured_results
WITH point AS (
    SELECT *, quantile_cont(accuracy, [0.25, 0.5, 0.75]) OVER (PARTITION BY stage_label, num_trees) AS q
    FROM measured_results
    WHERE stage_label IS NOT NULL
)
SELECT stage_label, num_trees, count(*) AS n,
    least(q[1], min(accuracy) FILTER (NOT is_outlier)) AS whisker_lo, q[1] AS q1, q[2] AS median, q[3] AS q3,
    greatest(q[3], max(accuracy) FILTER (NOT is_outlier)) AS whisker_hi, count(*) FILTER (is_outlier) AS n_outliers
FROM (SELECT *, greatest(q[1] - accuracy, accuracy - q[3]) > 1.5 * (q[3] - q[1]) + 1e-12 AS is_outlier FROM point)
GROUP BY stage_label, num_trees, q
