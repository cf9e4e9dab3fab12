SELECT relative_path, fields[1] AS currency, fields[2] AS time_label, fields[3] AS business,
       fields[4] AS oru, fields[5] AS plan_item, TRY_CAST(fields[6] AS DECIMAL(26, 6)) AS amount
FROM ${csv_lines}
WHERE reject_reason IS NULL
