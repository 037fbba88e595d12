-- uses: itau, cycles_exact
SELECT holder_id, count(credit_hash) AS matched_count,
       count(debit_hash) - count(credit_hash) AS unmatched_count,
       unmatched_count > matched_count AS needs_review
FROM (SELECT DISTINCT holder_id FROM itau) LEFT JOIN cycles_exact USING (holder_id)
GROUP BY holder_id
