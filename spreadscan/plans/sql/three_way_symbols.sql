SELECT run_id, symbol FROM {{listed_symbols}} GROUP BY ALL HAVING count(*) = 3
