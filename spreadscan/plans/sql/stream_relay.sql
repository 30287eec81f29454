WITH answered AS (
    SELECT record_id, decodable, symbol, record_value,
           max(error_code) FILTER (attempt = 1) AS code_1, max(error_code) FILTER (attempt = 2) AS code_2,
           max(error_code) FILTER (attempt = 3) AS code_3
    FROM {{read_tick_records}} decoded
    JOIN topic_records USING (record_id)
    LEFT JOIN put_refusals USING (record_id)
    GROUP BY ALL
)
SELECT record_id, CASE WHEN decodable THEN coalesce(symbol, 'unknown') END AS partition_key,
       CASE WHEN decodable THEN try(decode(record_value)) END AS data,
       CASE WHEN NOT decodable THEN 'undecodable' WHEN code_1 || code_2 || code_3 IS NULL THEN 'delivered'
            ELSE 'failed' END AS status,
       CASE WHEN NOT decodable THEN 0 WHEN code_1 IS NULL THEN 1 WHEN code_2 IS NULL THEN 2 ELSE 3 END AS attempts,
       CASE WHEN status = 'failed' THEN code_3 END AS error_code
FROM answered
