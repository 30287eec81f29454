SELECT topic, symbol, timestamp::DATE AS date, count(*) AS record_count, min(record_id) AS first_record_id,
       max(record_id) AS last_record_id, arg_max(price, record_id) AS last_price
FROM {{read_tick_records}} decoded
JOIN (SELECT DISTINCT record_id, topic FROM topic_records) topics USING (record_id)
WHERE symbol <> '' AND price IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
