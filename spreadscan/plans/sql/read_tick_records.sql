WITH texts AS (
    SELECT DISTINCT *, try(decode(record_value)) AS text FROM topic_records
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body FROM texts
)
SELECT record_id, replace(topic, 'crypto-prices-', '') AS feed, partition_no, offset_no, body IS NOT NULL AS decodable,
       CASE WHEN json_type(body, 'exchange') = 'VARCHAR' THEN body ->> 'exchange' END AS exchange,
       CASE WHEN json_type(body, 'symbol') = 'VARCHAR' THEN body ->> 'symbol' END AS symbol,
       CASE WHEN isfinite(try_cast(body ->> 'price' AS DOUBLE)) THEN try_cast(body ->> 'price' AS DOUBLE) END AS price,
       CASE WHEN json_type(body, 'currency') = 'VARCHAR' THEN body ->> 'currency' END AS currency,
       CASE WHEN regexp_matches(body ->> 'timestamp', 'T.*(Z|[+-][0-9:]+)$')
            THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) END AS timestamp
FROM objects
