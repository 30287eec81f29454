-- Ticks with a symbol, a time and a finite positive price, and that price in KRW at the fallback rate.
SELECT *, CASE WHEN currency = 'KRW' THEN price ELSE price * 1370 END AS krw
FROM ticks
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0
