-- uses: keyword_pairs
WITH opening AS (
    SELECT holder_id, strftime(debit_date, '%Y-%m') AS year_month, sum(debit) AS placed,
           count(credit_hash) AS n,
           format('{} cycle(s) of {} to {} days, closing from {} to {}',
                  count(credit_hash), min(cycle_days), max(cycle_days),
                  strftime(min(credit_date), '%Y-%m'), strftime(max(credit_date), '%Y-%m')) AS note
    FROM keyword_pairs
    GROUP BY 1, 2
), closing AS (
    SELECT holder_id, strftime(credit_date, '%Y-%m') AS year_month, sum(credit) AS returned
    FROM keyword_pairs
    WHERE credit_hash IS NOT NULL
    GROUP BY ALL
)
SELECT holder_id, year_month, coalesce(placed, 0)::DOUBLE AS inv_debits,
       coalesce(returned, 0)::DOUBLE AS inv_credits,
       (coalesce(returned, 0) - coalesce(placed, 0))::DOUBLE AS net_impact,
       coalesce(n, 0) AS cycle_count, if(n > 0, note, 'Credit month') AS notes
FROM opening FULL JOIN closing USING (holder_id, year_month)
