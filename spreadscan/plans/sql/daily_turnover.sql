SELECT symbol, date, count(*) AS trades, sum(price * volume) AS turnover_krw,
       sum(price * volume) / sum(volume) AS avg_price_krw,
       sum(price * volume) / sum(sum(price * volume)) OVER (PARTITION BY date) AS day_share
FROM (SELECT *, received_at::DATE AS date, try_cast(body ->> 'trade_volume' AS DOUBLE) AS volume FROM {{parsed_frames}})
WHERE currency = 'KRW' AND price > 0 AND volume > 0 AND isfinite(volume)
GROUP BY symbol, date
