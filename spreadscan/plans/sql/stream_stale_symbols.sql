SELECT exchange, symbol, timestamp AS last_seen,
       lead(timestamp) OVER (PARTITION BY exchange, symbol ORDER BY timestamp) AS resumed_at, last_price
FROM (SELECT exchange, symbol, timestamp, arg_max(price, seq) AS last_price FROM {{usable_ticks}} GROUP BY ALL)
QUALIFY epoch_us(coalesce(resumed_at, max(timestamp) OVER ())) - epoch_us(timestamp) > 60000000
