-- with: checked_lines
SELECT file_name, if(verdict = 'valid', label, NULL)::INT AS label, count(*) AS n_lines
FROM checked_lines
WHERE verdict <> 'header'
GROUP BY ALL
