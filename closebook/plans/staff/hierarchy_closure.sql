SELECT employee_code, unnest(line[2:]) AS ancestor_code,
       unnest(range(1, len(line)))::INTEGER AS distance
FROM ${reporting_lines}
