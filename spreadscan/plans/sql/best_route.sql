WITH usable AS {{usable_ticks}}, fresh AS (
    SELECT i.symbol, i.timestamp, t.exchange, last(t.krw ORDER BY t.timestamp, t.seq) AS krw
    FROM (SELECT DISTINCT symbol, timestamp FROM usable) i
    JOIN usable t ON t.symbol = i.symbol
     AND epoch_us(t.timestamp) BETWEEN epoch_us(i.timestamp) - 3000000 AND epoch_us(i.timestamp)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY krw, exchange) AS cheapness FROM fresh
)
SELECT symbol, timestamp, count(*)::INTEGER AS quotes, arg_min(exchange, cheapness) AS buy_exchange, min(krw) AS buy_price_krw,
       first(exchange ORDER BY krw DESC, exchange) FILTER (cheapness > 1) AS sell_exchange, max(krw) AS sell_price_krw,
       (max(krw) - min(krw)) / min(krw) * 100 AS gain_pct
FROM ranked
GROUP BY symbol, timestamp
HAVING count(*) >= 2
