WITH trades AS (
    SELECT *, unnest([5, 10, 25, 50]) AS fee_bps FROM {{standard_spreads}} WHERE price_left_krw <> price_right_krw
), nets AS (
    SELECT *, (greatest(price_left_krw, price_right_krw) * (1 - fee_bps / 1e4)
               / (least(price_left_krw, price_right_krw) * (1 + fee_bps / 1e4)) - 1) * 100 AS net
    FROM trades
)
SELECT symbol, buy_exchange, sell_exchange, fee_bps, count(*) AS matches,
       count(*) FILTER (net > 1e-6) AS profitable, avg(net) FILTER (net > 1e-6) AS avg_net_pct
FROM nets
GROUP BY ALL
