WITH whole_line AS (
    SELECT report_id, run_id, written_at, unnest(range(len(lines))) AS line_no,
        regexp_replace(unnest(lines), '\r$', '') AS line
    FROM (SELECT *, string_split(body, chr(10))[:-2] AS lines FROM run_reports)
), in_block AS (
    SELECT *,
        (count(*) FILTER (line ^@ 'Name=') OVER (PARTITION BY report_id ORDER BY line_no))::INT AS block_no,
        regexp_extract(line, '^([^=]*)=', 1) AS caption,
        TRY_CAST(regexp_extract(line, '^[^=]*= *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS number
    FROM whole_line
)
SELECT report_id, run_id, written_at, block_no, line_no, line, caption,
    if(isfinite(number), number, NULL) AS value,
    first_value(line[6:]) OVER (PARTITION BY report_id, block_no ORDER BY line_no) AS stage
FROM in_block
WHERE block_no > 0
