SELECT *,
    if(stage = 'BEST TREES SELECTION MODEL', 0,
        TRY_CAST(regexp_extract(stage, '^GENERATION-([1-9]\d{0,5})$', 1) AS INT)) AS generation
FROM stage_predictions
WHERE label IS NOT NULL AND prediction IS NOT NULL
