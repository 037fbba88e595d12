-- uses: silver
SELECT holder_id, row_hash AS transaction_id, bank_code,
       strftime(transaction_date, '%Y%m%d')::BIGINT AS transaction_date_key, transaction_date,
       value_date, description, reference_number, debit_amount::DOUBLE AS debit_amount,
       credit_amount::DOUBLE AS credit_amount, movement_type, earned::DOUBLE AS income_amount,
       spent::DOUBLE AS expense_amount, moved = 1 AS is_internal_transfer, currency, source_file,
       source_stream, ingested_at, row_hash
FROM silver
