-- uses: silver
SELECT holder_id, year_month, sum(earned) AS income, sum(spent) AS expense, count(*) AS n,
       sum(moved)::BIGINT AS transfers,
       row_number() OVER (PARTITION BY holder_id ORDER BY year_month DESC) AS recency
FROM silver
GROUP BY holder_id, year_month
