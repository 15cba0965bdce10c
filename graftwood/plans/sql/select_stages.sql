-- with: measured_results
SELECT run_id,
    max(accuracy) FILTER (generation = 0) AS btsm,
    max(accuracy) FILTER (generation = 1) AS g1,
    max(accuracy) FILTER (generation = 2) AS g2,
    max(accuracy) FILTER (generation = 14) AS g14,
    max(accuracy) FILTER (generation = 15) AS g15,
    count(DISTINCT generation)::INT AS n_stages
FROM measured_results
WHERE generation IN (0, 1, 2, 14, 15)
GROUP BY run_id
