SELECT run_id, exchange, unnest(symbols) AS symbol, fetched_at FROM {{lookups}}
