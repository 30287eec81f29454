SELECT exchange, received_at::DATE AS date, epoch_us(received_at) // 1000 - try_cast(clock AS BIGINT) AS latency_ms
FROM (SELECT *, json_extract(body, CASE WHEN exchange = 'binance' THEN 'E' ELSE 'timestamp' END) AS clock FROM {{parsed_frames}})
WHERE json_type(clock) IN ('BIGINT', 'UBIGINT')
