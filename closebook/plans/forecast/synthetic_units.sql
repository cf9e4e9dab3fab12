-- Reads the relation `real_units`.
SELECT * EXCLUDE (amount), sum(amount)::DECIMAL(26, 6) AS amount
FROM (
    SELECT r.* REPLACE (m.mapped_to AS oru, m.factor * r.amount AS amount)
    FROM real_units r
    JOIN master_codes m ON m.list_name = 'unit_member' AND m.code = r.oru
)
GROUP BY ALL
