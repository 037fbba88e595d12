-- uses: silver, silver_before_2025
SELECT holder_id, row_hash, s.bank_code, s.transaction_date, s.movement_type, s.ingested_at,
       o.movement_type AS previous_type,
       CASE WHEN o.movement_type IS NULL THEN 'inserted'
            WHEN o.movement_type <> s.movement_type THEN 'reclassified'
            WHEN o.ingested_at IS DISTINCT FROM s.ingested_at THEN 'reloaded'
            ELSE 'unchanged' END AS change_kind
FROM silver s LEFT JOIN silver_before_2025 o USING (holder_id, row_hash)
