SELECT run_id, exchange, symbol,
       CASE WHEN exchange = 'binance' THEN lower(symbol) || 'usdt@miniTicker' ELSE 'KRW-' || symbol END AS market_code
FROM (SELECT *, unnest(['binance', 'upbit', 'bithumb']) AS exchange FROM {{common_symbols}} WHERE in_universe)
WHERE exchange <> 'bithumb' OR on_bithumb IS NOT FALSE
