-- with: classified_feed
SELECT flow_id, host, timezone('UTC', started_at) AS started_at, prediction, votes, family
FROM classified_feed LEFT JOIN traffic_classes classes ON classes.label = prediction
WHERE prediction <> 0
