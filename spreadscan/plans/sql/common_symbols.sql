WITH listed AS {{listed_symbols}}, shared AS (
    SELECT run_id, symbol FROM listed WHERE exchange = 'upbit'
    INTERSECT
    SELECT run_id, symbol FROM listed WHERE exchange = 'binance'
)
SELECT shared.run_id, symbol, (row_number() OVER (PARTITION BY shared.run_id ORDER BY symbol))::INTEGER AS sort_position,
       sort_position <= 100 AS in_universe, list_contains(symbols, symbol) AS on_bithumb
FROM shared
LEFT JOIN {{lookups}} third ON third.run_id = shared.run_id AND exchange = 'bithumb'
