-- with: measured_results
SELECT run_id, max(generation) AS last_generation, max(accuracy) AS peak_accuracy,
    first(generation ORDER BY accuracy DESC, generation) AS peak_generation,
    max(generation) FILTER (accuracy <> earlier) AS last_change,
    (count(*) FILTER (accuracy < earlier))::INT AS n_drops
FROM (
    SELECT run_id, generation, max(accuracy) AS accuracy,
        lag(max(accuracy)) OVER (PARTITION BY run_id ORDER BY generation) AS earlier
    FROM measured_results
    WHERE generation IS NOT NULL
    GROUP BY run_id, generation
)
GROUP BY run_id
