SELECT l.seq AS seq_left, r.seq AS seq_right, l.symbol, exchange_left, exchange_right, l.timestamp,
       (epoch_us(r.timestamp) - epoch_us(l.timestamp)) / 1e6 AS gap_seconds,
       CASE WHEN isfinite(l.price) THEN l.price END AS price_left,
       CASE WHEN isfinite(r.price) THEN r.price END AS price_right
FROM ticks l
JOIN {{exchange_pairs}} pairs ON exchange_left = l.exchange
JOIN ticks r ON r.exchange = exchange_right AND r.symbol = l.symbol
 AND epoch_us(r.timestamp) BETWEEN epoch_us(l.timestamp) - 3000000 AND epoch_us(l.timestamp) + 3000000
