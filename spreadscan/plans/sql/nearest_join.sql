SELECT l.seq AS seq_left, r.seq AS seq_right, l.symbol, l.timestamp AS timestamp_left, r.timestamp AS timestamp_right,
       CASE WHEN isfinite(l.price) THEN l.price END AS price_left, r.price AS price_right
FROM ticks l
JOIN ticks r ON r.symbol = l.symbol
 AND epoch_us(r.timestamp) BETWEEN epoch_us(l.timestamp) - 5000000 AND epoch_us(l.timestamp) + 5000000
WHERE l.exchange = 'bithumb' AND r.exchange = 'upbit'
QUALIFY isfinite(r.price) AND row_number() OVER (
    PARTITION BY l.seq
    ORDER BY abs(epoch_us(r.timestamp) - epoch_us(l.timestamp)), r.timestamp,
             CASE WHEN r.timestamp > l.timestamp THEN r.seq ELSE -r.seq END) = 1
