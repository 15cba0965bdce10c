-- with: checked_lines
SELECT file_name, line_no, features, label::INT AS label FROM checked_lines WHERE verdict = 'valid'
