-- uses: exact_pairs
SELECT holder_id, row_number() OVER (
           PARTITION BY holder_id ORDER BY debit_date DESC, debit_hash, credit_date, credit_hash
       )::INT AS row_no,
       * EXCLUDE (holder_id, debit, credit)
FROM exact_pairs
QUALIFY row_no <= 20
