-- with: delivered_flows
SELECT flow_id, tag, (dense_rank() OVER (ORDER BY n_flows DESC, tag) - 1)::INT AS class_no
FROM (SELECT flow_id, tag, count(*) OVER (PARTITION BY tag) AS n_flows FROM delivered_flows WHERE tag IS NOT NULL)
