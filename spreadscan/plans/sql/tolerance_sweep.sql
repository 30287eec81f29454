WITH lefts AS (
    SELECT unnest([0, 1, 3, 5, 10]) AS tolerance_seconds, exchange_left, exchange_right, symbol, seq
    FROM {{usable_ticks}} usable
    JOIN {{standard_pairs}} pairs ON exchange_left = exchange
)
SELECT tolerance_seconds, l.exchange_left, l.exchange_right, l.symbol, count(*) AS left_ticks, count(seq_right) AS matches,
       count(*) FILTER (abs(spread_pct) >= 1) AS opportunities, avg(abs(spread_pct)) AS avg_abs_pct
FROM lefts l
LEFT JOIN {{standard_candidates}} m
  ON seq_left = seq AND m.exchange_right = l.exchange_right AND nearness = 1 AND distance <= tolerance_seconds
GROUP BY ALL
