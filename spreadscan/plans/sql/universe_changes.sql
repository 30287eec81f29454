WITH shared AS {{common_symbols}}, steps AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM {{decided_runs}}
    QUALIFY previous_run_id IS NOT NULL
)
SELECT steps.run_id, previous_run_id, symbol,
       CASE WHEN bool_or(in_universe AND shared.run_id = steps.run_id) THEN 'entered' ELSE 'left' END AS movement,
       CASE WHEN count(*) = 2 THEN 'cut' ELSE 'listing' END AS cause
FROM steps
JOIN shared ON shared.run_id IN (steps.run_id, previous_run_id)
GROUP BY ALL
HAVING count(*) FILTER (in_universe) = 1
