WITH files AS (
    SELECT relative_path, regexp_split_to_array(decode(file_bytes, 'replace'), '\r?\n') AS lines
    FROM ${current_files}
    WHERE relative_path LIKE 'forecast/%.csv'
), lines AS (
    SELECT relative_path, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM files
)
SELECT *, [
           nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
       ] AS fields,
       CASE WHEN NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*|)){6}')
                THEN 'FIELD_COUNT'
            WHEN NOT regexp_full_match(fields[6], '-?[0-9]+([.][0-9]+)?') THEN 'BAD_VALUE'
       END AS reject_reason
FROM lines
WHERE line_no > 1 AND line <> ''
