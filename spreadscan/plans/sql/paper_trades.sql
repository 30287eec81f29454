WITH quotes AS (
    SELECT exchange, symbol, timestamp, arg_max(krw, seq) AS krw FROM {{usable_ticks}} GROUP BY ALL
), orders AS (
    SELECT symbol, started_at + INTERVAL 5 SECOND AS filled_at,
           if(peak_pct < 0, exchange_left, exchange_right) AS buy_exchange,
           if(peak_pct < 0, exchange_right, exchange_left) AS sell_exchange
    FROM {{opportunity_episodes}}
), fills AS (
    SELECT o.*, (sold.krw * 0.999 / (bought.krw * 1.001) - 1) * 100 AS net
    FROM orders o
    ASOF JOIN quotes bought ON bought.symbol = o.symbol AND bought.exchange = buy_exchange AND filled_at >= bought.timestamp
    ASOF JOIN quotes sold ON sold.symbol = o.symbol AND sold.exchange = sell_exchange AND filled_at >= sold.timestamp
)
SELECT symbol, buy_exchange, sell_exchange, count(*) AS trades, count(*) FILTER (net > 1e-6) AS winners,
       avg(net) AS avg_net_pct, min(net) AS worst_net_pct
FROM fills
GROUP BY ALL
