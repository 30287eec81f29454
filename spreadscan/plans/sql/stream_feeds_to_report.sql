WITH published AS (
    SELECT date_trunc('minute', received_at) AS capture_start, row_number() OVER (ORDER BY received_at, seq) AS line_no,
           coalesce((SELECT usd_krw FROM {{usd_krw_rate}} ORDER BY fetched_at DESC, response_id DESC LIMIT 1), 1370) AS usd_krw,
           records.*
    FROM {{stream_ingest}} records JOIN feed_frames USING (seq)
), lines AS (
    SELECT * REPLACE (nullif(symbol, '') AS symbol), CASE WHEN currency = 'KRW' THEN price ELSE price * usd_krw END AS krw
    FROM published
), feeds AS (
    SELECT capture_start, exchange, currency, usd_krw, min(line_no) AS first_line, count(*) AS n FROM lines GROUP BY ALL
), pairs AS (
    SELECT capture_start, l.exchange AS exchange_left, r.exchange AS exchange_right, l.usd_krw,
           l.n AS ticks_left, r.n AS ticks_right
    FROM feeds l JOIN feeds r USING (capture_start)
    WHERE l.currency = 'KRW' AND (r.currency = 'USDT' OR r.first_line > l.first_line)
), nearest AS (
    SELECT capture_start, l.exchange AS exchange_left, r.exchange AS exchange_right, l.line_no,
           (l.krw - r.krw) / nullif(r.krw, 0) * 100 AS pct
    FROM lines l JOIN lines r USING (capture_start, symbol)
    WHERE abs(epoch(r.timestamp) - epoch(l.timestamp)) <= 3
    QUALIFY row_number() OVER (
        PARTITION BY l.line_no, r.exchange
        ORDER BY abs(epoch(r.timestamp) - epoch(l.timestamp)), r.timestamp,
                 CASE WHEN r.timestamp > l.timestamp THEN r.line_no ELSE -r.line_no END) = 1
)
SELECT pairs.*, count(line_no) AS matches, count(*) FILTER (abs(pct) >= 1) AS opportunities, avg(pct) AS avg_pct
FROM pairs LEFT JOIN nearest USING (capture_start, exchange_left, exchange_right)
GROUP BY ALL
