WITH records AS (
    SELECT DISTINCT *, date_trunc('second', appended_at) AS instant FROM topic_records
), seconds AS (
    SELECT instant, count(*) AS n, coalesce(sum(octet_length(record_value)), 0) AS size, max(of_key) AS of_key
    FROM (SELECT *, count(*) OVER (PARTITION BY instant, record_key) AS of_key FROM records)
    GROUP BY instant
)
SELECT instant::DATE AS date, sum(n)::BIGINT AS record_count, sum(size)::BIGINT AS value_bytes,
       first(instant ORDER BY n DESC, instant) AS peak_second, max(n) AS peak_records, max(size)::BIGINT AS peak_bytes,
       max(of_key) AS peak_key_records
FROM seconds
GROUP BY ALL
