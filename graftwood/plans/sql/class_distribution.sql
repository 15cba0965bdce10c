-- with: delivered_flows
SELECT CASE grouping(kind, tag) WHEN 0 THEN 'class' WHEN 1 THEN 'kind' ELSE 'total' END AS level,
    kind, tag, count(*) AS n_flows, count(*) / nullif((SELECT count(*) FROM delivered_flows), 0) AS share
FROM (
    SELECT tag,
        CASE WHEN tag IS NULL THEN 'untagged' WHEN label IS NULL THEN 'unknown' WHEN label = 0 THEN 'benign'
            ELSE 'attack' END AS kind
    FROM delivered_flows
)
GROUP BY ROLLUP (kind, tag)
