-- with: pool_fitness
SELECT * FROM (
    SELECT forest_no, row_number() OVER (PARTITION BY forest_no ORDER BY fitness DESC, tree_no)::INT AS place,
        tree_no, fitness, pool_fitness.place AS pool_place
    FROM pool_fitness
)
WHERE place <= 2
