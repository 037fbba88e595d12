-- uses: movements, pairs
SELECT m.*,
       CASE WHEN legs.row_hash IS NOT NULL THEN 'internal_transfer'
            WHEN credit > 0 AND debit = 0 THEN 'income'
            ELSE 'expense' END AS movement_type,
       if(movement_type = 'income', credit, 0) AS earned,
       if(movement_type = 'expense', debit, 0) AS spent,
       (movement_type = 'internal_transfer')::INT AS moved
FROM movements m
LEFT JOIN (
    SELECT holder_id, debit_hash AS row_hash FROM pairs
    UNION
    SELECT holder_id, credit_hash FROM pairs
) legs ON legs.holder_id = m.holder_id AND legs.row_hash = m.row_hash
