SELECT exchange, window_start, count(*) AS tick_count, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (price IS NULL OR NOT isfinite(price) OR price <= 0) AS bad_prices
FROM (
    SELECT *, time_bucket(INTERVAL 15 SECOND, timestamp) - to_seconds(unnest([0, 15, 30, 45])) AS window_start
    FROM ticks
    WHERE timestamp IS NOT NULL
)
GROUP BY ALL
