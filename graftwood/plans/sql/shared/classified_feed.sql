-- with: delivered_flows, feed_answers
SELECT flow_id, host, started_at, exported_at, label, prediction, votes
FROM (SELECT flow_id, prediction, count(*)::INT AS votes FROM feed_answers GROUP BY ALL)
JOIN delivered_flows USING (flow_id)
QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY votes DESC, prediction) = 1
