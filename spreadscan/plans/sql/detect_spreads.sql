WITH priced AS (
    SELECT *, CASE WHEN NOT isfinite(price) THEN NULL WHEN currency = 'KRW' THEN price ELSE price * 1370 END AS krw
    FROM ticks
), nearest AS (
    SELECT l.seq AS seq_left, r.seq AS seq_right, l.symbol, exchange_left, l.krw AS price_left_krw,
           exchange_right, r.krw AS price_right_krw, l.timestamp
    FROM priced l
    JOIN {{exchange_pairs}} pairs ON exchange_left = l.exchange
    JOIN priced r ON r.exchange = exchange_right AND r.symbol = l.symbol
     AND epoch_us(r.timestamp) BETWEEN epoch_us(l.timestamp) - 3000000 AND epoch_us(l.timestamp) + 3000000
    QUALIFY row_number() OVER (
        PARTITION BY l.seq, r.exchange
        ORDER BY abs(epoch_us(r.timestamp) - epoch_us(l.timestamp)), r.timestamp,
                 CASE WHEN r.timestamp > l.timestamp THEN r.seq ELSE -r.seq END) = 1
)
SELECT * EXCLUDE (timestamp),
       price_left_krw - price_right_krw AS spread_krw,
       (price_left_krw - price_right_krw) / nullif(price_right_krw, 0) * 100 AS spread_pct,
       CASE WHEN price_left_krw < price_right_krw THEN exchange_left ELSE exchange_right END AS buy_exchange,
       CASE WHEN price_left_krw < price_right_krw THEN exchange_right ELSE exchange_left END AS sell_exchange,
       timestamp
FROM nearest
WHERE price_right_krw IS NOT NULL
