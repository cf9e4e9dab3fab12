SELECT relative_path, line_no, line, reject_reason FROM ${csv_lines} WHERE reject_reason IS NOT NULL
