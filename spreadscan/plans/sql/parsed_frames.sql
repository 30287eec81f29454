-- Every frame with its tick fields, or the reason why it is rejected.
WITH texts AS (
    SELECT *, try(decode(payload)) AS text, exchange = 'binance' AS in_usdt FROM feed_frames
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body FROM texts
), fields AS (
    SELECT *,
           CASE WHEN in_usdt THEN (body ->> 'e') = '24hrMiniTicker' AND NOT list_has_any(json_keys(body), ['result', 'id'])
                WHEN exchange IN ('upbit', 'bithumb') THEN (body ->> 'type') = 'ticker' END AS is_ticker,
           CASE WHEN in_usdt AND json_type(body, 's') = 'VARCHAR' THEN body ->> 's'
                WHEN NOT in_usdt AND json_type(body, 'code') = 'VARCHAR' THEN body ->> 'code' END AS market,
           is_ticker AND CASE WHEN in_usdt THEN ends_with(market, 'USDT') ELSE starts_with(market, 'KRW-') END AS wanted,
           CASE WHEN in_usdt THEN body ->> 'c' ELSE body ->> 'trade_price' END AS quoted
    FROM objects
)
SELECT seq, exchange, received_at, payload, body,
       replace(market, CASE WHEN in_usdt THEN 'USDT' ELSE 'KRW-' END, '') AS symbol,
       CASE WHEN wanted AND isfinite(try_cast(quoted AS DOUBLE)) THEN try_cast(quoted AS DOUBLE) END AS price,
       CASE WHEN in_usdt THEN 'USDT' ELSE 'KRW' END AS currency,
       date_trunc('second', received_at) AS timestamp,
       CASE WHEN exchange NOT IN ('binance', 'upbit', 'bithumb') THEN NULL
            WHEN payload IS NOT NULL AND text IS NULL THEN 'bad_encoding'
            WHEN body IS NULL THEN 'bad_json'
            WHEN in_usdt AND is_ticker AND market IS NULL THEN 'missing_symbol'
            WHEN wanted AND quoted IS NULL THEN 'missing_price'
            WHEN wanted AND price IS NULL THEN 'bad_price' END AS reason
FROM fields
