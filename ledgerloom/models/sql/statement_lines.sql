-- The undisputed lines of each file's latest delivery, parsed, with the net sum through each.
WITH delivered AS (
    SELECT 'itau' AS bank_code, * FROM itau_account_lines
    UNION BY NAME
    SELECT 'bbva' AS bank_code, * FROM bbva_account_lines
), undisputed AS (
    SELECT * FROM delivered
    QUALIFY _sdc_batched_at IS NOT DISTINCT FROM max(_sdc_batched_at) OVER (
            PARTITION BY holder_id, bank_code, account_no, _sdc_filename)
        AND count(*) OVER (
            PARTITION BY holder_id, bank_code, account_no, _sdc_filename, _sdc_batched_at, line_no
        ) = 1
), parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN TRY_CAST(trim(t, ' ') AS DECIMAL(18, 6))::DECIMAL(30, 6) END
        FOR t IN [
            CASE WHEN bank_code = 'itau' THEN s
                 WHEN contains(s, '.') THEN replace(s, ',', '')
                 ELSE replace(s, ',', '.') END
            FOR s IN [debito, credito, saldo]
        ]
    ] AS amounts
    FROM undisputed
)
SELECT holder_id, bank_code, account_no, _sdc_filename AS source_file,
       _sdc_batched_at AS ingested_at, line_no, amounts[3] AS stated,
       CASE WHEN contains(fecha, '0000') THEN NULL
            WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') THEN try_strptime(fecha, '%Y-%m-%d')
            WHEN regexp_full_match(fecha, '\d\d/\d\d/\d{4}') THEN try_strptime(fecha, '%d/%m/%Y')
       END::DATE AS booked,
       sum(coalesce(abs(amounts[2]), 0) - coalesce(abs(amounts[1]), 0)) OVER (
           PARTITION BY holder_id, bank_code, account_no, _sdc_filename ORDER BY line_no) AS through
FROM parsed
