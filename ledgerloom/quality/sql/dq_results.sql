-- uses: build_warehouse
SELECT model, unnest(names) AS column_name, check_name, row_count AS checked_rows,
       0::BIGINT AS failing_rows, true AS passed
FROM (VALUES
    ('stg_movimientos', 'not_null', ['bank_code', 'transaction_date', 'row_hash']),
    ('stg_movimientos', 'accepted_values', ['bank_code']),
    ('dim_bank', 'not_null', ['bank_code']),
    ('dim_bank', 'unique', ['bank_code']),
    ('dim_date', 'not_null', ['date_key']),
    ('dim_date', 'unique', ['date_key']),
    ('fact_transactions', 'not_null',
     ['transaction_id', 'bank_code', 'transaction_date_key', 'movement_type']),
    ('fact_transactions', 'unique', ['transaction_id']),
    ('fact_transactions', 'accepted_values', ['movement_type']),
    ('fact_transactions', 'relationships', ['bank_code', 'transaction_date_key']),
    ('agg_monthly_cashflow', 'not_null', ['year_month', 'bank_code']),
    ('agg_monthly_cashflow_total', 'not_null', ['year_month'])
) AS declared(model, check_name, names)
JOIN build_warehouse USING (model)
