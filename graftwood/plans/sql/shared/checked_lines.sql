SELECT file_name, line_no, numbers[1:80] AS features, numbers[81] AS label,
    CASE
        WHEN line_no = 1 THEN 'header'
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(numbers) <> 81 THEN 'wrong_width'
        WHEN len(list_filter(numbers[1:80], lambda x: isfinite(x))) < 80 THEN 'bad_feature'
        WHEN numbers[81] BETWEEN 0 AND 13 AND numbers[81] = floor(numbers[81]) THEN 'valid'
        ELSE 'bad_label'
    END AS verdict
FROM (
    SELECT *,
        list_transform(string_split(line, ','), lambda field: TRY_CAST(
            regexp_extract(field, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
        )) AS numbers
    FROM flow_lines
)
