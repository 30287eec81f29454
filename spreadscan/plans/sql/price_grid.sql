SELECT symbol, grid_time,
       last(krw ORDER BY timestamp, seq) FILTER (exchange = 'binance') AS binance_krw,
       last(krw ORDER BY timestamp, seq) FILTER (exchange = 'upbit') AS upbit_krw,
       last(krw ORDER BY timestamp, seq) FILTER (exchange = 'bithumb') AS bithumb_krw
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, timestamp) + to_seconds(unnest([0, 10, 20, 30])) AS grid_time
    FROM {{usable_ticks}}
    WHERE exchange IN ('binance', 'upbit', 'bithumb')
)
WHERE epoch_us(grid_time) - epoch_us(timestamp) BETWEEN 0 AND 29999999
GROUP BY ALL
