-- uses: silver_months
SELECT holder_id, bank_code, o.year_month AS outflow_month, i.year_month AS inflow_month,
       o.net::DOUBLE AS outflow_net, i.net::DOUBLE AS inflow_net,
       (o.net + i.net)::DOUBLE AS residual
FROM silver_months o JOIN silver_months i USING (holder_id, bank_code)
WHERE o.net > 100000 AND i.net < -100000
  AND datediff('month', (o.year_month || '-01')::DATE, (i.year_month || '-01')::DATE) = 6
