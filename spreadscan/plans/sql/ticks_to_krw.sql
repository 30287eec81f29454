SELECT seq, exchange, symbol, timestamp, rate_id, coalesce(rate::DOUBLE, 1370) AS usd_krw,
       CASE WHEN NOT isfinite(price) THEN NULL WHEN currency = 'KRW' THEN price ELSE price * usd_krw END AS price_krw
FROM ticks
ASOF LEFT JOIN {{usd_krw_timeline}} rates ON timestamp >= fetched_at
