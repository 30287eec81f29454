WITH RECURSIVE edges AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM {{return_correlations}}
    WHERE exchange = 'binance' AND observations >= 30 AND correlation >= 0.5
), reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM {{usable_ticks}} WHERE exchange = 'binance'
    UNION
    SELECT reach.symbol, other FROM reach JOIN edges ON edges.symbol = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM edges WHERE edges.symbol = reach.symbol) AS links
FROM reach
GROUP BY symbol
