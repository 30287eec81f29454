SELECT nullif(exchange, '') AS exchange, nullif(symbol, '') AS symbol, CASE WHEN isfinite(price) THEN price END AS price,
       nullif(currency, '') AS currency, date_trunc('second', timestamp) AS timestamp
FROM ticks
