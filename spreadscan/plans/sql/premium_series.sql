SELECT symbol, bucket_start, (upbit - binance) / binance * 100 AS premium_pct
FROM (
    SELECT symbol, time_bucket(INTERVAL 10 SECOND, timestamp) AS bucket_start,
           last(krw ORDER BY timestamp, seq) FILTER (exchange = 'upbit') AS upbit,
           last(krw ORDER BY timestamp, seq) FILTER (exchange = 'binance') AS binance
    FROM {{usable_ticks}}
    GROUP BY ALL
)
WHERE abs(premium_pct) <= 20
