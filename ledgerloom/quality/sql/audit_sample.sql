-- uses: silver
SELECT holder_id, row_hash, bank_code, year_month, movement_type, transaction_date, description,
       debit_amount::DOUBLE AS debit_amount, credit_amount::DOUBLE AS credit_amount,
       count(*) OVER stratum AS stratum_rows, stratum_rows / least(stratum_rows, 20) AS weight
FROM silver
WINDOW stratum AS (PARTITION BY bank_code, year_month, movement_type)
QUALIFY row_number() OVER (stratum ORDER BY md5(holder_id || '|' || row_hash)) <= 20
