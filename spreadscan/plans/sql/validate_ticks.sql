SELECT seq, exchange, symbol, concat_ws(',',
    CASE WHEN exchange NOT IN ('binance', 'upbit', 'bithumb') THEN 'exchange' END,
    CASE WHEN symbol IS NULL OR symbol = '' OR length(symbol) > 20 OR regexp_matches(symbol, '[ a-z]') THEN 'symbol' END,
    CASE WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'price' END,
    CASE WHEN currency IS DISTINCT FROM (CASE WHEN exchange = 'binance' THEN 'USDT' ELSE 'KRW' END) THEN 'currency' END,
    CASE WHEN timestamp IS NULL THEN 'timestamp' END) AS reasons
FROM ticks
WHERE reasons <> ''
