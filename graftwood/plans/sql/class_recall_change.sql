-- with: answered_rows
WITH recall AS (
    SELECT run_id, generation, label, avg((prediction = label)::INT) AS recall,
        max(generation) OVER (PARTITION BY run_id) AS last_generation
    FROM answered_rows
    GROUP BY run_id, generation, label
)
SELECT run_id, label, last_generation, selected.recall AS recall_before, evolved.recall AS recall_after,
    selected.recall > 0 AND evolved.recall = 0 AS lost
FROM recall selected JOIN recall evolved USING (run_id, label, last_generation)
WHERE selected.generation = 0 AND evolved.generation = last_generation AND last_generation > 0
