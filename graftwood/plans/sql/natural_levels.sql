SELECT setting, value, row_number() OVER (PARTITION BY setting ORDER BY value)::INT AS place,
    count(*) AS n_rows, count(DISTINCT run_id) AS n_runs
FROM (
    SELECT run_id, unnest(['num_trees', 'num_forests']) AS setting, unnest([num_trees, num_forests]) AS value
    FROM run_results
)
WHERE value IS NOT NULL
GROUP BY setting, value
