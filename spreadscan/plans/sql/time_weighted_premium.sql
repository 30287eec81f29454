WITH standing AS (
    SELECT exchange, symbol, krw, epoch_us(timestamp) AS since,
           least(since + 30000000, epoch_us(lead(timestamp) OVER (PARTITION BY exchange, symbol ORDER BY timestamp, seq))) AS until
    FROM {{usable_ticks}}
), spans AS (
    SELECT u.symbol, greatest(u.since, b.since) AS since, least(u.until, b.until) AS until, (u.krw - b.krw) / b.krw * 100 AS pct
    FROM standing u JOIN standing b ON b.symbol = u.symbol AND b.since < u.until AND u.since < b.until
    WHERE u.exchange = 'upbit' AND b.exchange = 'binance'
), pieces AS (
    SELECT *, least(until, (day_no + 1) * 86400000000) - greatest(since, day_no * 86400000000) AS micros
    FROM (SELECT *, unnest(generate_series(since // 86400000000, until // 86400000000)) AS day_no FROM spans)
)
SELECT symbol, DATE '1970-01-01' + day_no::INTEGER AS date, sum(micros) / 1e6 AS covered_seconds,
       coalesce(sum(micros) FILTER (abs(pct) >= 1), 0) / 1e6 AS open_seconds, sum(pct * micros) / sum(micros) AS avg_pct
FROM pieces
WHERE micros > 0
GROUP BY ALL
