-- uses: canonical
SELECT holder_id, row_hash, bank_code, transaction_date, debit_amount::DOUBLE AS debit_amount,
       credit_amount::DOUBLE AS credit_amount,
       first(c.source_file ORDER BY c.ingested_at DESC, c.source_file DESC) AS source_file,
       max(c.ingested_at) AS ingested_at, min(c.ingested_at) AS first_ingested_at,
       count(*) AS copies
FROM canonical c
GROUP BY ALL
