-- uses: canonical, pairs
WITH loaded AS (
    SELECT holder_id, row_hash, min(ingested_at) AS loaded_at,
           if(credit_amount > 0 AND coalesce(debit_amount, 0) = 0, 'income', 'expense') AS own_type
    FROM canonical
    WHERE ingested_at IS NOT NULL
    GROUP BY ALL
), completed AS (
    SELECT p.holder_id, unnest([debit_hash, credit_hash]) AS row_hash,
           greatest(d.loaded_at, c.loaded_at) AS both_at
    FROM pairs p
    JOIN loaded d ON d.holder_id = p.holder_id AND d.row_hash = debit_hash
    JOIN loaded c ON c.holder_id = p.holder_id AND c.row_hash = credit_hash
), timed AS (
    SELECT holder_id, row_hash, loaded_at, own_type, min(both_at) AS matched_at
    FROM loaded LEFT JOIN completed USING (holder_id, row_hash)
    GROUP BY ALL
)
SELECT holder_id, row_hash, loaded_at AS valid_from, matched_at AS valid_to,
       own_type AS movement_type
FROM timed WHERE matched_at IS DISTINCT FROM loaded_at
UNION ALL
SELECT holder_id, row_hash, matched_at, NULL, 'internal_transfer'
FROM timed WHERE matched_at IS NOT NULL
