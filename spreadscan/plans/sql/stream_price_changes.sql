SELECT seq, exchange, symbol, price, currency, timestamp,
       lag(price) OVER (PARTITION BY exchange, symbol ORDER BY seq) AS previous_price
FROM ticks
WHERE symbol IS NOT NULL AND isfinite(price)
QUALIFY price IS DISTINCT FROM previous_price
