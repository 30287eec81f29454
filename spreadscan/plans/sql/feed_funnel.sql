SELECT exchange, received_at::DATE AS date, count(*) AS frames, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND price IS NULL) AS ignored, count(*) FILTER (price = previous) AS unchanged,
       count(price) FILTER (price IS DISTINCT FROM previous) AS changed,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT *, lag(price) OVER (PARTITION BY exchange, symbol, price IS NULL ORDER BY seq) AS previous FROM {{parsed_frames}}
)
GROUP BY ALL
