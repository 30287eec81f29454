-- The standard spreads, priced at the rate in force.
SELECT seq_left, seq_right, symbol, exchange_left, exchange_right, timestamp, usd_krw, spread_pct AS fixed_rate_pct,
       l AS price_left_krw, r AS price_right_krw, l - r AS spread_krw, (l - r) / r * 100 AS spread_pct,
       CASE WHEN l < r THEN exchange_left ELSE exchange_right END AS buy_exchange,
       CASE WHEN l < r THEN exchange_right ELSE exchange_left END AS sell_exchange
FROM (
    SELECT *, coalesce(rate::DOUBLE, 1370) AS usd_krw,
           CASE WHEN currency_left = 'KRW' THEN price_left ELSE price_left * usd_krw END AS l,
           CASE WHEN currency_right = 'KRW' THEN price_right ELSE price_right * usd_krw END AS r
    FROM {{standard_spreads}} matches
    ASOF LEFT JOIN {{usd_krw_timeline}} rates ON timestamp >= fetched_at
)
