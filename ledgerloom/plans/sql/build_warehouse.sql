-- uses: movements, dim_date
WITH sizes AS (
    SELECT count(*) AS facts, count(DISTINCT (holder_id, year_month, bank_code)) AS monthly,
           count(DISTINCT (holder_id, year_month)) AS totals,
           count(DISTINCT (holder_id, date_trunc('quarter', transaction_date), bank_code))
               AS quarterly,
           count(DISTINCT (holder_id, year_month[:4], month(transaction_date) > 6, bank_code))
               AS halves,
           count(DISTINCT (holder_id, year_month[:4], bank_code)) AS yearly,
           (SELECT count(*) FROM dim_date) AS days
    FROM movements
)
SELECT unnest(['stg_movimientos', 'dim_bank', 'dim_date', 'fact_transactions',
               'agg_monthly_cashflow', 'agg_monthly_cashflow_total', 'agg_quarterly_cashflow',
               'agg_semester_cashflow', 'agg_yearly_cashflow']) AS model,
       unnest(['silver'] || repeat(['gold'], 8)) AS layer,
       unnest([facts, 3, days, facts, monthly, totals, quarterly, halves, yearly]) AS row_count,
       unnest([4, 2, 2, 8, 2, 1, 0, 0, 0]) AS checks_run, 0 AS checks_failed
FROM sizes
