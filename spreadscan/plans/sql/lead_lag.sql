WITH closes AS (
    SELECT exchange, symbol, floor(epoch(timestamp))::BIGINT AS t, last(price ORDER BY timestamp, seq) AS price
    FROM {{usable_ticks}}
    GROUP BY ALL
), moves AS (
    SELECT c.exchange, c.symbol, c.t, ln(c.price / p.price) AS r
    FROM closes c JOIN closes p ON p.exchange = c.exchange AND p.symbol = c.symbol AND p.t = c.t - 1
    WHERE abs(r) <= 0.1
)
SELECT y.symbol, y.exchange, (y.t - x.t)::INTEGER AS lag_seconds, count(*) AS observations,
       CASE WHEN min(x.r) < max(x.r) AND min(y.r) < max(y.r) THEN corr(x.r, y.r) END AS correlation
FROM moves x JOIN moves y ON y.symbol = x.symbol AND y.t BETWEEN x.t - 3 AND x.t + 3
WHERE x.exchange = 'binance' AND y.exchange <> 'binance'
GROUP BY ALL
HAVING count(*) >= 5
