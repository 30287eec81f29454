WITH measured AS (
    SELECT exchange, (epoch_us(max(timestamp) OVER (ORDER BY seq)) - epoch_us(timestamp)) / 1e6 AS lateness
    FROM ticks
    WHERE timestamp IS NOT NULL
)
SELECT exchange, allowed_seconds, count(*) AS tick_count, count(*) FILTER (lateness > allowed_seconds) AS late_count,
       max(lateness) AS max_lateness_seconds
FROM (SELECT *, unnest([0, 3, 10, 60, 600]) AS allowed_seconds FROM measured)
GROUP BY ALL
