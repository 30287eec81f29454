SELECT batch_no, count(*) AS offered, count(*) FILTER (status = 'delivered') AS sent,
       count(*) FILTER (status = 'failed') AS failed, max(attempts) AS calls,
       (sum(sent) OVER (ORDER BY batch_no))::BIGINT AS total_sent
FROM (
    SELECT *, (row_number() OVER (ORDER BY record_id) + 99) // 100 AS batch_no
    FROM {{stream_relay}}
    WHERE status <> 'undecodable'
)
GROUP BY batch_no
