-- with: pool_answers, pool_fitness
WITH class_total AS (
    SELECT size.place AS k, flow_id, label, prediction, count(*) AS votes, sum(voter.fitness) AS weight
    FROM pool_answers
    JOIN pool_fitness voter USING (tree_no)
    JOIN pool_fitness size ON voter.place <= size.place
    GROUP BY ALL
), outcome AS (
    SELECT k, flow_id,
        label = first(prediction ORDER BY votes DESC, prediction) AS by_majority,
        label = first(prediction ORDER BY weight DESC, prediction) AS by_weight
    FROM class_total
    GROUP BY k, flow_id, label
)
SELECT place AS k, tree_no,
    count(*) FILTER (by_majority) AS majority_right, count(*) FILTER (by_weight) AS weighted_right
FROM pool_fitness LEFT JOIN outcome ON k = place
GROUP BY ALL
