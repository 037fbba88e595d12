-- uses: open_ended_pairs
SELECT holder_id, debit_hash, debit_date, debit_amt,
       if(count(credit_hash) > 0, 'recovered', 'open') AS status,
       min(credit_date) AS first_credit_date
FROM open_ended_pairs
GROUP BY ALL
