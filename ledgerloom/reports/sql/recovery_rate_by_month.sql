-- uses: exact_pairs
SELECT holder_id, strftime(debit_date, '%Y-%m') AS year_month, count(*) AS debits,
       sum(debit)::DOUBLE AS debit_total, count(*) FILTER (came_back) AS recovered,
       sum(if(came_back, debit, 0))::DOUBLE AS recovered_total,
       100 * recovered / debits AS recovered_pct
FROM (
    SELECT DISTINCT holder_id, debit_hash, debit_date, debit, credit_hash IS NOT NULL AS came_back
    FROM exact_pairs
)
GROUP BY 1, 2
