-- with: checked_lines
SELECT file_name, verdict, count(*) AS n_lines, min(line_no) AS first_line FROM checked_lines GROUP BY ALL
