SELECT seq_left, seq_right, m.symbol, exchange_left, exchange_right,
       CASE WHEN isfinite(l.price) THEN l.price END AS price_left, price_left_krw, r.price AS price_right, price_right_krw
FROM {{detect_spreads}} m
JOIN ticks l ON l.seq = seq_left
JOIN ticks r ON r.seq = seq_right
