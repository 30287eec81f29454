-- Every lookup with the list of its symbols, null if it failed.
SELECT run_id, exchange, fetched_at, list_distinct(CASE
    WHEN exchange = 'upbit' AND json_type(body) = 'ARRAY'
        THEN [replace(m, 'KRW-', '') FOR m IN json_extract_string(body, '$[*].market') IF starts_with(m, 'KRW-')]
    WHEN exchange = 'binance' AND json_type(body, '$.symbols') = 'ARRAY'
        THEN [(e ->> 'baseAsset') FOR e IN json_extract(body, '$.symbols[*]')
              IF (e ->> 'quoteAsset') = 'USDT' AND (e ->> 'status') = 'TRADING']
    WHEN exchange = 'bithumb' AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data'), 'OBJECT') = 'OBJECT'
        THEN [k FOR k IN coalesce(json_keys(body, '$.data'), []) IF k <> 'date']
    END) AS symbols
FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END AS body FROM listing_snapshots)
