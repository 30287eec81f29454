WITH RECURSIVE closes AS (
    SELECT time_bucket(INTERVAL 10 SECOND, timestamp) AS bucket_start, exchange, symbol,
           last(price ORDER BY timestamp, seq) AS price
    FROM {{usable_ticks}}
    GROUP BY ALL
), best AS (
    SELECT bucket_start, x.exchange AS source, y.exchange AS target, symbol, y.price / x.price AS factor
    FROM closes x JOIN closes y USING (bucket_start, symbol)
    WHERE x.exchange <> y.exchange
    QUALIFY row_number() OVER (PARTITION BY bucket_start, source, target ORDER BY factor DESC, symbol) = 1
), tours AS (
    SELECT bucket_start, [source, target] AS stops, [symbol] AS coins, factor FROM best
    UNION ALL
    SELECT t.bucket_start, list_append(stops, target), list_append(coins, symbol), t.factor * best.factor
    FROM tours t JOIN best ON best.bucket_start = t.bucket_start AND source = stops[-1]
    WHERE stops[-1] <> stops[1] AND NOT list_contains(stops[2:], target)
)
SELECT bucket_start, array_to_string(stops, '>') AS route, array_to_string(coins, '>') AS symbols,
       len(coins)::INTEGER AS legs, factor
FROM tours
WHERE stops[-1] = stops[1] AND stops[1] = list_min(stops) AND factor > 1.010000001
