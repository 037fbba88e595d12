-- uses: statement_lines
WITH balanced AS (
    SELECT *, through + last_value(stated - through IGNORE NULLS) OVER (
        PARTITION BY holder_id, bank_code, account_no, source_file ORDER BY line_no) AS balance
    FROM statement_lines
), usable AS (
    SELECT * FROM balanced WHERE balance IS NOT NULL AND booked IS NOT NULL
), months AS (
    SELECT holder_id, bank_code, account_no, unnest(generate_series(
        date_trunc('month', min(booked)), max(booked), INTERVAL 1 MONTH))::DATE AS opens
    FROM usable
    GROUP BY holder_id, bank_code, account_no
), ends AS (
    SELECT DISTINCT ON (holder_id, bank_code, account_no, opens) *
    FROM months JOIN usable USING (holder_id, bank_code, account_no)
    WHERE booked <= last_day(opens)
    ORDER BY booked DESC, ingested_at DESC NULLS LAST, source_file DESC, line_no DESC
)
SELECT holder_id, bank_code, account_no, strftime(opens, '%Y-%m') AS year_month, balance,
       booked AS balance_date, booked < opens AS is_carried,
       balance - lag(balance) OVER (PARTITION BY holder_id, bank_code, account_no ORDER BY opens)
           AS balance_change
FROM ends
