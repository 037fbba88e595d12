-- The three raw tables as one, with dates and amounts parsed and the loader's filters flagged.
WITH unified AS (
    SELECT holder_id, 'itau' AS bank_code, NULL AS suc, fecha, NULL AS fecha_valor,
           concepto AS description, referencia AS reference_number, debito, credito, saldo,
           _sdc_filename AS source_file, _sdc_stream AS source_stream,
           _sdc_batched_at AS ingested_at,
           coalesce(concepto LIKE '%SALDO ANTERIOR' OR concepto LIKE '%SALDO FINAL', false)
               AS is_filtered
    FROM itau_debito
    UNION ALL
    SELECT holder_id, 'scotia', suc, fecha, fecha_valor, descripcion, comprobante, debito, credito,
           NULL, _sdc_filename, _sdc_stream, _sdc_batched_at, false
    FROM scotia_debito
    UNION ALL
    SELECT holder_id, 'bbva', NULL, fecha, NULL, concepto, referencia, debito, credito, saldo,
           _sdc_filename, _sdc_stream, _sdc_batched_at, fecha IS NULL
    FROM bbva_debito
), pointed AS (
    SELECT *, [
        CASE WHEN bank_code = 'itau' THEN t
             WHEN contains(t, '.') THEN replace(t, ',', '')
             ELSE replace(t, ',', '.') END
        FOR t IN [debito, credito, saldo]
    ] AS numbers
    FROM unified
)
SELECT * EXCLUDE (numbers),
       [
           CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(t, ' ') AS DECIMAL(18, 6))::DECIMAL(30, 6) END
           FOR t IN numbers
       ] AS amounts,
       [
           CASE WHEN contains(t, '0000') THEN NULL
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d')::DATE
                WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}') THEN try_strptime(t, '%d/%m/%Y')::DATE
           END
           FOR t IN [fecha, fecha_valor]
       ] AS dates
FROM pointed
