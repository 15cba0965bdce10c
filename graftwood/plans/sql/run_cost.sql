-- with: block_values
SELECT num_forests, num_trees, if(stage ^@ 'GENERATION-', 'generation', 'forest') AS phase,
    count(DISTINCT run_id) AS n_runs, count(*) AS n_blocks,
    sum(train_seconds) AS total_seconds, avg(train_seconds) AS mean_seconds, max(train_seconds) AS max_seconds
FROM block_values LEFT JOIN experiment_runs USING (run_id)
WHERE train_seconds IS NOT NULL AND (stage ^@ 'RANDOM FOREST ' OR stage ^@ 'GENERATION-')
GROUP BY ALL
