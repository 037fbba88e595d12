-- uses: pairs
SELECT DISTINCT ON (holder_id, row_hash, side) *
FROM (
    SELECT holder_id, debit_hash AS row_hash, 'debit' AS side, amount::DOUBLE AS amount,
           debit_bank AS bank_code, debit_date AS transaction_date, credit_bank AS partner_bank,
           credit_date AS partner_date
    FROM pairs
    UNION ALL
    SELECT holder_id, credit_hash, 'credit', amount, credit_bank, credit_date, debit_bank,
           debit_date
    FROM pairs
)
ORDER BY partner_date, partner_bank
