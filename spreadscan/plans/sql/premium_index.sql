WITH closes AS (
    SELECT exchange, symbol, date_trunc('minute', timestamp) AS minute_start, last(price ORDER BY timestamp, seq) AS price
    FROM {{usable_ticks}}
    WHERE currency = if(exchange = 'binance', 'USDT', 'KRW')
    GROUP BY ALL
), implied AS (
    SELECT won.exchange, minute_start, count(*) AS symbols, median(won.price / dollar.price) AS implied_rate
    FROM closes won JOIN closes dollar USING (symbol, minute_start)
    WHERE won.exchange <> 'binance' AND dollar.exchange = 'binance'
    GROUP BY ALL
)
SELECT implied.*, coalesce(rate::DOUBLE, 1370) AS official_rate, (implied_rate / official_rate - 1) * 100 AS premium_pct
FROM implied
ASOF LEFT JOIN {{usd_krw_timeline}} rates ON minute_start >= fetched_at
