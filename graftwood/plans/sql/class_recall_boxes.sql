-- with: latest_blocks, stated_class_metrics
WITH point AS (
    SELECT stage, label, recall, quantile_cont(recall, [0.25, 0.5, 0.75]) OVER (PARTITION BY stage, label) AS q
    FROM stated_class_metrics SEMI JOIN latest_blocks USING (report_id, block_no)
    WHERE recall IS NOT NULL AND stage IN ('BEST TREES SELECTION MODEL', 'GENERATION-15')
)
SELECT stage, label, count(*) AS n, least(q[1], min(recall) FILTER (NOT is_outlier)) AS whisker_lo,
    q[1] AS q1, q[2] AS median, q[3] AS q3, greatest(q[3], max(recall) FILTER (NOT is_outlier)) AS whisker_hi,
    count(*) FILTER (is_outlier) AS n_outliers
FROM (SELECT *, greatest(q[1] - recall, recall - q[3]) > 1.5 * (q[3] - q[1]) + 1e-12 AS is_outlier FROM point)
GROUP BY stage, label, q
