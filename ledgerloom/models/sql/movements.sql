-- uses: canonical
-- The newest copy of each movement, with its month and its amounts with 0 for null.
SELECT DISTINCT ON (holder_id, row_hash)
       *, strftime(transaction_date, '%Y-%m') AS year_month,
       coalesce(debit_amount, 0) AS debit, coalesce(credit_amount, 0) AS credit,
       translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
FROM canonical
ORDER BY ingested_at DESC, reference_number DESC, description DESC, source_file DESC,
         source_stream DESC, account_id_raw DESC, value_date DESC, balance_amount DESC
