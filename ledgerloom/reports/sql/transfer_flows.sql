-- uses: pairs
SELECT strftime(debit_date, '%Y-%m') AS year_month, debit_bank, credit_bank, count(*) AS transfers,
       count(DISTINCT holder_id) AS holders, sum(p.amount)::DOUBLE AS amount,
       sum(if(month(credit_date) <> month(debit_date), p.amount, 0))::DOUBLE AS in_transit_amount,
       avg(lag_days) AS mean_lag_days
FROM (SELECT DISTINCT ON (holder_id, debit_hash) * FROM pairs ORDER BY credit_date, credit_bank) p
GROUP BY ALL
