WITH closes AS (
    SELECT exchange, symbol, time_bucket(INTERVAL 30 SECOND, timestamp) AS bucket, last(price ORDER BY timestamp, seq) AS price
    FROM {{usable_ticks}}
    GROUP BY ALL
)
SELECT c.*, ln(c.price / p.price) AS log_return
FROM closes c
LEFT JOIN closes p ON p.exchange = c.exchange AND p.symbol = c.symbol AND p.bucket = c.bucket - INTERVAL 30 SECOND
