-- uses: canonical
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS date_value, year(d)::INT AS year,
       month(d)::INT AS month, day(d)::INT AS day, strftime(d, '%Y-%m') AS year_month,
       quarter(d)::INT AS quarter, month(d)::INT AS month_of_semester,
       ((month(d) + 5) // 6)::INT AS semester, year(d) || '-S' || semester AS year_semester,
       isodow(d) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))
    FROM canonical
) AS days(d)
