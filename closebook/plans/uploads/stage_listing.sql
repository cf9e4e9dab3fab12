SELECT relative_path, size_bytes, changed_at,
       string_split(relative_path, '/')[:-2][1] AS top_folder,
       string_split(relative_path, '/')[-1] AS base_name,
       string_split(base_name, '.')[1] AS stem, string_split(base_name, '.')[-1] AS extension,
       relative_path[-5:] IN ('.xlsx', '.xlsm') AS is_workbook
FROM ${current_files}
