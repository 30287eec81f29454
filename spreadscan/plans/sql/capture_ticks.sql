SELECT nullif(exchange, '') AS exchange, nullif(symbol, '') AS symbol, price, nullif(currency, '') AS currency,
       date_trunc('second', timestamp) AS timestamp
FROM {{read_tick_records}}
WHERE decodable AND record_id IN (
    SELECT record_id FROM topic_records WHERE appended_at < (SELECT min(appended_at) FROM topic_records) + INTERVAL 60 SECOND)
