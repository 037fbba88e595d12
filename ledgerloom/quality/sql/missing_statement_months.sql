-- uses: canonical
WITH active AS (
    SELECT DISTINCT holder_id, bank_code, date_trunc('month', transaction_date) AS m FROM canonical
), steps AS (
    SELECT *, lead(m) OVER (PARTITION BY holder_id, bank_code ORDER BY m) AS next FROM active
)
SELECT holder_id, bank_code, strftime(m + INTERVAL 1 MONTH, '%Y-%m') AS gap_start,
       strftime(next - INTERVAL 1 MONTH, '%Y-%m') AS gap_end,
       (datediff('month', m, next) - 1)::INT AS missing_months,
       (SELECT count(DISTINCT o.m)::INT FROM active o
        WHERE o.holder_id = s.holder_id AND o.m > s.m AND o.m < s.next) AS other_bank_months
FROM steps s
WHERE datediff('month', m, next) > 1
