WITH rated AS (
    SELECT *, coalesce((SELECT usd_krw FROM {{usd_krw_rate}} ORDER BY fetched_at DESC, response_id DESC LIMIT 1), 1370) AS usd_krw
    FROM {{read_ticks_csv}}
    WHERE status = 'ok'
), lines AS (
    SELECT *, CASE WHEN currency = 'KRW' THEN price ELSE price * usd_krw END AS krw,
           first(currency) OVER feed AS first_currency, first(line_no) OVER feed AS first_line
    FROM rated
    WINDOW feed AS (PARTITION BY file_id, exchange ORDER BY line_no)
)
SELECT l.file_id, l.line_no AS line_left, r.line_no AS line_right, l.usd_krw, l.symbol, l.exchange AS exchange_left,
       l.krw AS price_left_krw, r.exchange AS exchange_right, r.krw AS price_right_krw, l.krw - r.krw AS spread_krw,
       (l.krw - r.krw) / nullif(r.krw, 0) * 100 AS spread_pct,
       CASE WHEN l.krw < r.krw THEN l.exchange ELSE r.exchange END AS buy_exchange,
       CASE WHEN l.krw < r.krw THEN r.exchange ELSE l.exchange END AS sell_exchange, l.timestamp
FROM lines l
JOIN lines r ON r.file_id = l.file_id AND r.symbol = l.symbol AND abs(epoch(r.timestamp) - epoch(l.timestamp)) <= 3
WHERE l.first_currency = 'KRW' AND (r.first_currency = 'USDT' OR (r.first_currency = 'KRW' AND r.first_line > l.first_line))
QUALIFY r.krw IS NOT NULL AND row_number() OVER (
    PARTITION BY l.file_id, l.line_no, r.exchange
    ORDER BY abs(epoch(r.timestamp) - epoch(l.timestamp)), r.timestamp,
             CASE WHEN r.timestamp > l.timestamp THEN r.line_no ELSE -r.line_no END) = 1
