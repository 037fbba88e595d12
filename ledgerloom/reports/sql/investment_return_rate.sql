-- uses: placement_returns
-- Fifty halvings of an interval that holds every possible factor.
WITH RECURSIVE search AS (
    SELECT holder_id, count(*) AS cycles, sum(debit)::DOUBLE AS invested,
           sum(credit)::DOUBLE AS returned, list([debit_amt, cycle_days / 365]) AS terms,
           1::DOUBLE AS yearly_factor, 1 AS step
    FROM placement_returns
    WHERE credit_hash IS NOT NULL
    GROUP BY holder_id
    UNION ALL
    SELECT holder_id, cycles, invested, returned, terms,
           yearly_factor + pow(0.5, step)
               * sign(returned - list_sum([t[1] * pow(yearly_factor, t[2]) FOR t IN terms])),
           step + 1
    FROM search
    WHERE step < 50
)
SELECT holder_id, cycles, invested, returned, round(yearly_factor, 9) AS yearly_factor
FROM search
WHERE step = 50
