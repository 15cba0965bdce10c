-- with: pool_answers, pool_fitness
SELECT tree_no, label, count(*) AS n_flows, count(*) FILTER (prediction = label) AS n_right,
    fitness, place <= 11 AS selected
FROM pool_answers JOIN pool_fitness USING (tree_no)
GROUP BY ALL
