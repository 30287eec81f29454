WITH signed AS (
    SELECT *, CASE WHEN abs(spread_pct) >= 1 THEN sign(spread_pct) ELSE 0 END AS direction FROM {{standard_spreads}}
), marked AS (
    SELECT *, lag(direction) OVER w = direction AND epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) <= 60000000 AS goes_on
    FROM signed
    WINDOW w AS (PARTITION BY symbol, exchange_left, exchange_right ORDER BY timestamp, seq_left)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE)
              OVER (PARTITION BY symbol, exchange_left, exchange_right ORDER BY timestamp, seq_left) AS episode
    FROM marked
)
SELECT symbol, exchange_left, exchange_right, first(seq_left ORDER BY timestamp, seq_left) AS first_seq,
       min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS matches,
       arg_max(spread_pct, abs(spread_pct)) AS peak_pct
FROM numbered
WHERE direction <> 0
GROUP BY symbol, exchange_left, exchange_right, episode
