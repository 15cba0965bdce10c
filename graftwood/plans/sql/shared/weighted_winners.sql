-- with: pool_answers, pool_fitness
SELECT *, weight - lead(weight, 1, 0) OVER heaviest AS margin
FROM (
    SELECT flow_id, label, prediction, sum(fitness)::BIGINT AS weight, count(*)::INT AS agreeing
    FROM pool_answers JOIN pool_fitness USING (tree_no)
    WHERE place <= 11
    GROUP BY ALL
)
WINDOW heaviest AS (PARTITION BY flow_id ORDER BY weight DESC, prediction)
QUALIFY row_number() OVER heaviest = 1
