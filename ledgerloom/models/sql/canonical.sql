-- uses: raw_rows
SELECT holder_id, bank_code, suc AS account_id_raw, dates[1] AS transaction_date,
       dates[2] AS value_date, description, reference_number, abs(amounts[1]) AS debit_amount,
       abs(amounts[2]) AS credit_amount, amounts[3] AS balance_amount, 'UYU' AS currency,
       source_file, source_stream, ingested_at,
       md5(concat(bank_code, '|', transaction_date, '|', reference_number, '|', description, '|',
                  debit_amount, '|', credit_amount)) AS row_hash
FROM raw_rows
WHERE NOT is_filtered AND dates[1] IS NOT NULL
