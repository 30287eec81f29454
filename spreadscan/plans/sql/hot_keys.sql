SELECT topic, symbol, count(*) AS estimated_rows, (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_rows
FROM (SELECT topic, try(decode(record_key)) AS symbol FROM topic_records)
WHERE symbol IS NOT NULL
GROUP BY topic, symbol
QUALIFY estimated_rows * 50 >= topic_rows
