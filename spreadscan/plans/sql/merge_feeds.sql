SELECT record_id, topic, exchange, symbol, price, currency, timestamp
FROM topic_records JOIN {{read_tick_records}} decoded USING (record_id)
WHERE decodable
