WITH sound AS (
    SELECT *, row_number() OVER runs AS position, lead(fetched_at) OVER runs AS next_at
    FROM {{lookups}}
    WHERE len(symbols) > 0
    WINDOW runs AS (PARTITION BY exchange ORDER BY run_id)
), islands AS (
    SELECT *, position - row_number() OVER (PARTITION BY exchange, symbol ORDER BY run_id) AS island
    FROM (SELECT * EXCLUDE (symbols), unnest(symbols) AS symbol FROM sound)
)
SELECT exchange, symbol, min(run_id) AS first_run_id, arg_min(fetched_at, run_id) AS valid_from,
       arg_max_null(next_at, run_id) AS valid_to, count(*) AS lookups
FROM islands
GROUP BY exchange, symbol, island
