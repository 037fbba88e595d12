-- uses: silver
SELECT holder_id, year_month, bank_code, sum(earned) AS income, sum(spent) AS expense,
       count(*) AS n, sum(moved)::BIGINT AS transfers
FROM silver
GROUP BY ALL
