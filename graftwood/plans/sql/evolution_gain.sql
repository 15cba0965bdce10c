-- with: measured_results
SELECT training_split, num_forests, num_trees, count(*) AS n_runs,
    count(*) FILTER (evolved > selected) AS improved,
    count(*) FILTER (evolved = selected) AS unchanged,
    count(*) FILTER (evolved < selected) AS worsened,
    avg(selected) AS mean_before, avg(evolved) AS mean_after,
    count(*) FILTER (evolved > best_forest) AS beat_forests
FROM (
    SELECT run_id, training_split, num_forests, num_trees,
        max(accuracy) FILTER (generation = 0) AS selected,
        max(accuracy) FILTER (generation = 15) AS evolved,
        max(accuracy) FILTER (forest > 0) AS best_forest
    FROM measured_results
    GROUP BY ALL
)
WHERE selected IS NOT NULL AND evolved IS NOT NULL
GROUP BY ALL
