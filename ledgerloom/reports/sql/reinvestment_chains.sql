-- uses: placement_returns
WITH RECURSIVE linked AS (
    SELECT DISTINCT ON (p.holder_id, p.debit_hash) p.*, s.debit_hash AS next_hash
    FROM placement_returns p LEFT JOIN placement_returns s
      ON s.holder_id = p.holder_id AND s.debit_date BETWEEN p.credit_date AND p.credit_date + 10
     AND s.debit BETWEEN p.credit * 0.95 AND p.credit
    ORDER BY s.debit_date, s.debit_hash
), walked AS (
    SELECT holder_id, debit_hash, debit_date, debit_amt, next_hash, debit_hash AS last_hash,
           debit_amt AS last_amt, 0 AS rollovers, credit_hash IS NOT NULL AS is_closed
    FROM linked
    WHERE next_hash IS NULL
    UNION ALL
    SELECT l.holder_id, l.debit_hash, l.debit_date, l.debit_amt, l.next_hash, last_hash, last_amt,
           rollovers + 1, is_closed
    FROM linked l JOIN walked w ON w.holder_id = l.holder_id AND w.debit_hash = l.next_hash
)
SELECT * FROM walked
