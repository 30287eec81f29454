-- The runs in which both lookups that decide the universe succeeded.
SELECT run_id, max(fetched_at) AS started_at
FROM {{lookups}}
GROUP BY run_id
HAVING count(symbols) FILTER (exchange IN ('upbit', 'binance')) = 2
