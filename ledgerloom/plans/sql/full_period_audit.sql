-- uses: bronze_months, silver_months, keyword_pairs
WITH counted AS (
    SELECT holder_id, year_month, landed - n AS lost_rows, net,
           (SELECT count(DISTINCT debit_hash) FROM keyword_pairs k
            WHERE k.holder_id = s.holder_id AND strftime(debit_date, '%Y-%m') = s.year_month
              AND credit_hash IS NOT NULL) AS cycles_opened,
           (SELECT count(DISTINCT credit_hash) FROM keyword_pairs k
            WHERE k.holder_id = s.holder_id AND strftime(credit_date, '%Y-%m') = s.year_month)
               AS cycles_closed
    FROM silver_months s JOIN bronze_months USING (holder_id, bank_code, year_month)
    WHERE bank_code = 'itau'
)
SELECT holder_id, year_month, 'NO_SHIFT' AS shift_verdict, lost_rows, net::DOUBLE AS net_flow,
       cycles_opened, cycles_closed,
       CASE WHEN abs(net) <= 10000 THEN 'BALANCED'
            WHEN if(net > 0, cycles_opened, cycles_closed) > 0 THEN 'LEGITIMATE'
            ELSE 'INVESTIGATE' END AS conclusion
FROM counted
