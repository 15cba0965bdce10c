WITH split_line AS (
    SELECT *,
        if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+'),
            list_transform(
                regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda field: nullif(nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), ''), 'NA')
            ),
            NULL) AS fields
    FROM result_lines
), checked AS (
    SELECT data.file_name, data.line_no, header.fields AS captions,
        if(len(data.fields) = len(header.fields), data.fields, NULL) AS texts,
        list_transform(texts, lambda field: TRY_CAST(
            regexp_extract(field, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
        )).list_transform(lambda number: if(isfinite(number), number, NULL)) AS numbers,
        list_transform(numbers, lambda number: if(number = floor(number), TRY_CAST(number AS INT), NULL)) AS counts
    FROM split_line data
    LEFT JOIN split_line header ON header.file_name = data.file_name AND header.line_no = 1
    WHERE data.line_no > 1 AND data.line <> '' AND data.line IS DISTINCT FROM header.line
)
SELECT file_name, line_no, texts IS NOT NULL AS well_formed,
    texts[list_position(captions, 'Name')] AS stage,
    texts[list_position(captions, 'Algo')] AS algo,
    counts[list_position(captions, 'NumTrees')] AS num_trees,
    counts[list_position(captions, 'NumForests')] AS num_forests,
    numbers[list_position(captions, 'TrainingSplit')] AS training_split,
    numbers[list_position(captions, 'Accuracy')] AS accuracy
FROM checked
