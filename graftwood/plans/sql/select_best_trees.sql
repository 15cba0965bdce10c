-- with: pool_fitness
SELECT place, tree_no, forest_no, fitness, accuracy FROM pool_fitness WHERE place <= 11
