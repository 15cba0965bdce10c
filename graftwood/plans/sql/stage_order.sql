-- with: staged_results
SELECT stage,
    CASE WHEN forest > 0 THEN 'forest' WHEN generation = 0 THEN 'selection' WHEN generation > 0 THEN 'generation'
    END AS kind,
    coalesce(forest, generation) AS stage_no, stage_label,
    if(stage_label IS NULL, NULL, row_number() OVER (ORDER BY forest NULLS LAST, generation NULLS LAST))::INT AS place,
    count(*) AS n_rows
FROM staged_results
GROUP BY stage, forest, generation, stage_label
