-- with: block_lines
WITH heading AS (
    SELECT report_id, block_no, list(class ORDER BY first_line) AS classes
    FROM (
        SELECT report_id, block_no, regexp_extract(caption, '\d+')::INT AS class, min(line_no) AS first_line
        FROM block_lines
        WHERE regexp_full_match(caption, 'Precision\(\d{1,9}\.0\)')
        GROUP BY ALL
    )
    GROUP BY ALL
), opening AS (
    SELECT report_id, block_no, min(line_no) AS opens FROM block_lines WHERE line ^@ 'Confusion matrix' GROUP BY ALL
), extent AS (
    SELECT report_id, block_no, opens, min(line_no) AS closes
    FROM block_lines JOIN opening USING (report_id, block_no)
    WHERE caption = 'Accuracy' AND line_no > opens
    GROUP BY ALL
), matrix_line AS (
    SELECT report_id, block_no, stage, classes, classes[line_no - opens] AS label,
        regexp_extract_all(line, '[^ ]+')[1:len(classes)] AS entries
    FROM block_lines JOIN extent USING (report_id, block_no) JOIN heading USING (report_id, block_no)
    WHERE line_no > opens AND line_no < closes AND closes - opens - 1 = len(classes)
), entry AS (
    SELECT *, unnest(generate_series(1, len(entries))) AS j,
        TRY_CAST(regexp_extract(unnest(entries), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS value
    FROM matrix_line
)
SELECT report_id, block_no, stage, label, classes[j] AS prediction, TRY_CAST(value AS BIGINT) AS n
FROM entry
QUALIFY value > 0 AND bool_and(coalesce(TRY_CAST(value AS BIGINT) = value, false))
    OVER (PARTITION BY report_id, block_no, label ORDER BY j)
