WITH cents AS (
    SELECT id, rate AS new_rate, if(buy_exchange = 'binance', sell_exchange, buy_exchange) AS other_exchange,
           (if(buy_exchange = 'binance', sell_price_krw, buy_price_krw) * 100)::HUGEINT AS other,
           ((if(buy_exchange = 'binance', buy_price_krw, sell_price_krw) * 100)::HUGEINT * (rate * 1000000)::HUGEINT) AS scaled,
           sign(scaled) * ((abs(scaled) + 685000000) // 1370000000) AS binance
    FROM stored_opportunities
    ASOF JOIN {{usd_krw_timeline}} rates ON detected_at >= fetched_at
    WHERE exchange_rate = 1370 AND (buy_exchange = 'binance') <> (sell_exchange = 'binance')
), judged AS (
    SELECT *, CASE WHEN binance > 0 THEN (2000000 * abs(other - binance) + binance) // (2 * binance) END AS millionths,
           coalesce(millionths BETWEEN 10000 AND 99999999, false) AS stays
    FROM cents
)
SELECT id, if(stays, 'updated', 'deleted') AS action, new_rate,
       (binance::DECIMAL(20, 0) * 0.01)::DECIMAL(20, 2) AS binance_price_krw,
       CASE WHEN stays THEN if(binance < other, 'binance', other_exchange) END AS buy_exchange,
       CASE WHEN stays THEN if(binance < other, other_exchange, 'binance') END AS sell_exchange,
       CASE WHEN stays THEN (millionths::BIGINT * 0.0001)::DECIMAL(8, 4) END AS spread_pct
FROM judged
