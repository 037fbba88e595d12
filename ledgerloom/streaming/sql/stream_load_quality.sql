-- uses: raw_rows
SELECT bank_code, ingested_at::DATE AS load_date, count(*) AS raw_rows,
       count(*) FILTER (is_filtered) AS filtered_rows,
       count(*) FILTER (NOT is_filtered AND dates[1] IS NULL) AS undated_rows,
       count(*) FILTER (NOT is_filtered AND ingested_at::DATE - dates[1] > 60) AS late_rows,
       10 * undated_rows > count(*) - filtered_rows AS alert
FROM raw_rows
WHERE ingested_at IS NOT NULL
GROUP BY 1, 2
