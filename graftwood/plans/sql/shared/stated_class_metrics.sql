-- with: block_lines
SELECT report_id, block_no, run_id, stage, regexp_extract(caption, '\((\d+)', 1)::INT AS label,
    first(value ORDER BY line_no) FILTER (caption ^@ 'Precision') AS "precision",
    first(value ORDER BY line_no) FILTER (caption ^@ 'Recall') AS recall,
    first(value ORDER BY line_no) FILTER (caption ^@ 'FPR') AS fpr,
    first(value ORDER BY line_no) FILTER (caption ^@ 'F1-Score') AS f1
FROM block_lines
WHERE regexp_full_match(caption, '(Precision|Recall|FPR|F1-Score)\(\d{1,9}\.0\)')
GROUP BY ALL
