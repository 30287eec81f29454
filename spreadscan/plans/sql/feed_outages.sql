WITH gaps AS (
    SELECT exchange, lag(timestamp) OVER (PARTITION BY exchange ORDER BY timestamp) AS silent_from, timestamp AS silent_to,
           (epoch_us(silent_to) - epoch_us(silent_from)) / 1e6 AS gap_seconds
    FROM (SELECT DISTINCT exchange, timestamp FROM ticks WHERE timestamp IS NOT NULL)
    QUALIFY gap_seconds > 10
)
SELECT gaps.*, count(*) FILTER (ticks.exchange <> gaps.exchange) AS other_ticks
FROM gaps
LEFT JOIN ticks ON timestamp > silent_from AND timestamp < silent_to
GROUP BY ALL
