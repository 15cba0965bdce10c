-- with: pool_fitness
SELECT tree_no, forest_no, n_flows, fitness, accuracy FROM pool_fitness
