SELECT process_id, employee_code, concat_ws(',',
           if(count(DISTINCT [payee_id]) > 1, 'payee_id', NULL),
           if(count(DISTINCT [status_code]) > 1, 'status_code', NULL),
           if(count(DISTINCT [job_code]) > 1, 'job_code', NULL),
           if(count(DISTINCT [performance]) > 1, 'performance', NULL),
           if(count(DISTINCT [talent]) > 1, 'talent', NULL),
           if(count(DISTINCT [country_code]) > 1, 'country_code', NULL),
           if(count(DISTINCT [annual_salary]) > 1, 'annual_salary', NULL),
           if(count(DISTINCT [nb_of_months]) > 1, 'nb_of_months', NULL)
       ) AS disputed_columns
FROM ${eligibility_snapshot}
GROUP BY process_id, employee_code
HAVING count(*) > 1
