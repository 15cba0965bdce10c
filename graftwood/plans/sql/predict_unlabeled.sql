-- with: delivered_flows, feed_answers, pool_fitness
WITH winner AS (
    SELECT flow_id, first(prediction ORDER BY weight DESC, prediction) AS prediction
    FROM (
        SELECT flow_id, prediction, sum(fitness) AS weight
        FROM feed_answers JOIN pool_fitness USING (tree_no)
        WHERE place <= 11
        GROUP BY ALL
    )
    GROUP BY flow_id
)
SELECT flow_id, host, prediction, classes.class_name AS predicted_name
FROM delivered_flows
LEFT JOIN winner USING (flow_id)
LEFT JOIN traffic_classes classes ON classes.label = prediction
