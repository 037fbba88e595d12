-- uses: silver
SELECT holder_id, bank_code, year_month, count(*) AS n, sum(debit) AS debits,
       sum(credit) AS credits, sum(spent) AS expense, sum(earned) AS income,
       sum(if(moved = 1, debit + credit, 0)) AS transferred,
       round(sum(spent) - sum(earned), 2) AS net
FROM silver
GROUP BY ALL
