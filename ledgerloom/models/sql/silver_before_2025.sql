-- uses: canonical
-- Silver as it stood before the loads of 2025.
WITH early AS (
    SELECT holder_id, row_hash, bank_code, transaction_date, coalesce(debit_amount, 0) AS debit,
           coalesce(credit_amount, 0) AS credit, max(ingested_at) AS ingested_at
    FROM canonical
    WHERE coalesce(canonical.ingested_at < TIMESTAMP '2025-01-01', true)
    GROUP BY ALL
), legs AS (
    SELECT DISTINCT d.holder_id, unnest([d.row_hash, c.row_hash]) AS row_hash
    FROM early d
    JOIN early c ON c.holder_id = d.holder_id AND round(c.credit, 2) = round(d.debit, 2)
    WHERE d.debit > 0 AND c.credit > 0 AND c.bank_code <> d.bank_code
      AND c.transaction_date - d.transaction_date BETWEEN 0 AND 7
)
SELECT early.*, strftime(transaction_date, '%Y-%m') AS year_month,
       CASE WHEN legs.row_hash IS NOT NULL THEN 'internal_transfer'
            WHEN credit > 0 AND debit = 0 THEN 'income'
            ELSE 'expense' END AS movement_type,
       if(movement_type = 'income', credit, 0) AS earned,
       if(movement_type = 'expense', debit, 0) AS spent,
       (movement_type = 'internal_transfer')::INT AS moved
FROM early
LEFT JOIN legs ON legs.holder_id = early.holder_id AND legs.row_hash = early.row_hash
