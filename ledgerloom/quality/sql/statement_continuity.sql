-- uses: statement_lines
WITH spans AS (
    SELECT holder_id, bank_code, account_no, source_file,
           min(booked) AS first_date, max(booked) AS last_date,
           arg_min(stated - through, line_no) AS opening,
           arg_max(stated - through, line_no) + arg_max(through, line_no) AS closing
    FROM statement_lines
    GROUP BY holder_id, bank_code, account_no, source_file
    HAVING count(booked) > 0
), chained AS (
    SELECT *, lag(source_file) OVER w AS previous_file, lag(closing) OVER w AS previous,
           lag(last_date) OVER w AS previous_date
    FROM spans
    WINDOW w AS (
        PARTITION BY holder_id, bank_code, account_no ORDER BY first_date, last_date, source_file)
)
SELECT holder_id, bank_code, account_no, source_file, first_date, last_date,
       opening::DOUBLE AS opening_balance, closing::DOUBLE AS closing_balance, previous_file,
       previous::DOUBLE AS previous_closing, (opening - previous)::DOUBLE AS difference,
       CASE WHEN previous_file IS NULL THEN 'FIRST'
            WHEN opening - previous IS NULL THEN 'INCOMPLETE'
            WHEN abs(opening - previous) < 0.01 THEN 'OK'
            WHEN first_date > previous_date THEN 'BREAK'
            ELSE 'OVERLAP' END AS status
FROM chained
