WITH sizes AS (
    SELECT run_id, max(len(symbols)) FILTER (exchange = 'upbit') AS upbit_symbols,
           max(len(symbols)) FILTER (exchange = 'binance') AS binance_symbols,
           max(len(symbols)) FILTER (exchange = 'bithumb') AS bithumb_symbols
    FROM {{lookups}}
    GROUP BY run_id
)
SELECT run_id, upbit_symbols, binance_symbols, bithumb_symbols,
       if(upbit_symbols + binance_symbols IS NULL, NULL, count(symbol)) AS common_symbols,
       if(upbit_symbols + binance_symbols + bithumb_symbols IS NULL, NULL, count(*) FILTER (on_bithumb)) AS three_way_symbols,
       if(upbit_symbols + binance_symbols IS NULL, NULL, count(*) FILTER (in_universe)) AS universe_size
FROM sizes
LEFT JOIN {{common_symbols}} shared USING (run_id)
GROUP BY run_id, upbit_symbols, binance_symbols, bithumb_symbols
