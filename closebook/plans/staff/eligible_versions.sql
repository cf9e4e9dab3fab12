SELECT p.*, h.*
FROM merit_processes p
JOIN employee_history h ON list_contains(p.company_codes, h.company_code)
    AND p.eligibility_cutoff BETWEEN h.start_date AND h.end_date
WHERE p.status_id <> 3 AND h.status_code IS NOT NULL
  AND coalesce(h.termination_date >= p.eligibility_cutoff, true)
