-- uses: deliveries
SELECT holder_id, source_file, ingested_at, opened::DOUBLE AS opening_balance,
       closed::DOUBLE AS closing_balance, movement_rows, paid::DOUBLE AS debits,
       received::DOUBLE AS credits, gap::DOUBLE AS difference,
       CASE WHEN gap IS NULL THEN 'INCOMPLETE' WHEN abs(gap) < 0.01 THEN 'OK' ELSE 'MISMATCH' END
           AS status
FROM (SELECT *, closed - (opened + received - paid) AS gap FROM deliveries)
