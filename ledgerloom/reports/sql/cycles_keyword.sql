-- uses: keyword_pairs
SELECT * EXCLUDE (debit, credit) FROM keyword_pairs
