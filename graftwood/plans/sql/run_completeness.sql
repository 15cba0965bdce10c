-- with: block_values
WITH expected AS (
    SELECT run_id, slot,
        CASE
            WHEN slot <= num_forests THEN 'RANDOM FOREST ' || slot
            WHEN slot = num_forests + 1 THEN 'BEST TREES SELECTION MODEL'
            ELSE 'GENERATION-' || (slot - num_forests - 1)
        END AS stage
    FROM (
        SELECT run_id, num_forests, unnest(generate_series(1, num_forests::BIGINT + 1 + generations)) AS slot
        FROM experiment_runs
        WHERE num_forests >= 1 AND generations >= 0
    )
), recorded AS (
    SELECT run_id, stage, true AS found FROM run_results WHERE isfinite(accuracy)
    UNION
    SELECT run_id, stage, true FROM block_values WHERE is_finished
)
SELECT run_id, count(*) AS n_expected, count(found) AS n_found,
    arg_min(stage, slot) FILTER (found IS NULL) AS first_missing,
    CASE n_found WHEN n_expected THEN 'complete' WHEN 0 THEN 'absent' ELSE 'partial' END AS status
FROM expected LEFT JOIN recorded USING (run_id, stage)
GROUP BY run_id
