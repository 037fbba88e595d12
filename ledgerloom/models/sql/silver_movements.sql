-- uses: silver
SELECT holder_id, bank_code, account_id_raw, transaction_date, value_date, description,
       reference_number, debit_amount::DOUBLE AS debit_amount,
       credit_amount::DOUBLE AS credit_amount, balance_amount::DOUBLE AS balance_amount, currency,
       source_file, source_stream, ingested_at, movement_type, row_hash
FROM silver
