-- All usable ticks of the standard pairs within ten seconds. "nearness" ranks each left tick's partners.
WITH usable AS {{usable_ticks}}
SELECT l.seq AS seq_left, r.seq AS seq_right, l.symbol, exchange_left, exchange_right,
       l.timestamp, r.timestamp AS timestamp_right, abs(epoch_us(r.timestamp) - epoch_us(l.timestamp)) / 1e6 AS distance,
       l.price AS price_left, l.currency AS currency_left, r.price AS price_right, r.currency AS currency_right,
       l.krw AS price_left_krw, r.krw AS price_right_krw, l.krw - r.krw AS spread_krw,
       (l.krw - r.krw) / r.krw * 100 AS spread_pct,
       CASE WHEN l.krw < r.krw THEN exchange_left ELSE exchange_right END AS buy_exchange,
       CASE WHEN l.krw < r.krw THEN exchange_right ELSE exchange_left END AS sell_exchange,
       row_number() OVER (
           PARTITION BY l.seq, r.exchange
           ORDER BY abs(epoch_us(r.timestamp) - epoch_us(l.timestamp)), r.timestamp,
                    CASE WHEN r.timestamp > l.timestamp THEN r.seq ELSE -r.seq END) AS nearness
FROM usable l
JOIN {{standard_pairs}} pairs ON exchange_left = l.exchange
JOIN usable r ON r.exchange = exchange_right AND r.symbol = l.symbol
 AND epoch_us(r.timestamp) BETWEEN epoch_us(l.timestamp) - 10000000 AND epoch_us(l.timestamp) + 10000000
