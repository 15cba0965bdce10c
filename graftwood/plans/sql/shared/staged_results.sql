SELECT *,
    CASE WHEN generation = 0 THEN 'BTSM' WHEN generation > 0 THEN 'G' || generation ELSE 'RF' || forest
    END AS stage_label
FROM (
    SELECT *,
        TRY_CAST(regexp_extract(stage, '^RANDOM FOREST ([1-9]\d{0,5})$', 1) AS INT) AS forest,
        if(stage = 'BEST TREES SELECTION MODEL', 0,
            TRY_CAST(regexp_extract(stage, '^GENERATION-([1-9]\d{0,5})$', 1) AS INT)) AS generation
    FROM run_results
)
