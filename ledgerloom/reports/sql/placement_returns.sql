-- uses: keyword_pairs
SELECT DISTINCT ON (holder_id, debit_hash) *
FROM keyword_pairs
ORDER BY abs(cycle_days - 180), credit_date, credit_hash
