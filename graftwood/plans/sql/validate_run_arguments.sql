SELECT *, problems = '' AND NOT output_taken AS runnable
FROM (
    SELECT run_id,
        concat_ws(',',
            if(num_classes >= 2, NULL, 'num_classes'),
            if(num_trees >= 1, NULL, 'num_trees'),
            if(num_forests >= 1, NULL, 'num_forests'),
            if(impurity IN ('gini', 'entropy'), NULL, 'impurity'),
            if(max_depth BETWEEN 0 AND 30, NULL, 'max_depth'),
            if(max_bins >= 2, NULL, 'max_bins'),
            if(in_file <> '', NULL, 'in_file'),
            if(out_name <> '', NULL, 'out_name'),
            if(generations >= 0, NULL, 'generations'),
            if(feature_subset IN ('auto', 'all', 'sqrt', 'log2', 'onethird'), NULL, 'feature_subset'),
            if(training_split > 0 AND training_split < 100, NULL, 'training_split')
        ) AS problems,
        coalesce(out_name, '') <> ''
            AND row_number() OVER (PARTITION BY out_name ORDER BY submitted_at, run_id) > 1 AS output_taken
    FROM experiment_runs
)
