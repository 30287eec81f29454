WITH marked AS (
    SELECT *, epoch_us(detected_at) - epoch_us(lag(detected_at)
              OVER (PARTITION BY symbol, buy_exchange, sell_exchange ORDER BY detected_at)) > 60000000 AS opens
    FROM stored_opportunities
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol, buy_exchange, sell_exchange ORDER BY detected_at) AS n
    FROM marked
)
SELECT symbol, buy_exchange, sell_exchange, min(detected_at) AS started_at, max(detected_at) AS ended_at,
       count(*) AS opportunity_count, max(spread_pct) AS max_spread_pct
FROM numbered
GROUP BY symbol, buy_exchange, sell_exchange, n
