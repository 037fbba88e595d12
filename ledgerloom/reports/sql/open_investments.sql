-- uses: itau, open_ended_pairs
SELECT holder_id,
       CASE WHEN days < 150 THEN '0-149' WHEN days <= 210 THEN '150-210' ELSE '211+' END
           AS age_band,
       count(*) AS placements, sum(debit)::DOUBLE AS open_amount, min(debit_date) AS oldest_date
FROM (SELECT *, (SELECT max(transaction_date) FROM itau) - debit_date AS days FROM open_ended_pairs)
WHERE credit_hash IS NULL
GROUP BY ALL
