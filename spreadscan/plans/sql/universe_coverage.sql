WITH starts AS (
    SELECT started_at, max(run_id) AS run_id FROM {{decided_runs}} GROUP BY started_at
), dated AS (
    SELECT * FROM {{stream_spreads}} found ASOF LEFT JOIN starts ON timestamp >= started_at
)
SELECT timestamp::DATE AS date,
       CASE WHEN run_id IS NULL THEN 'no_run' WHEN sort_position IS NULL THEN 'not_common'
            WHEN sort_position <= 100 THEN 'in_universe' ELSE 'cut' END AS standing,
       count(DISTINCT symbol) AS symbols, count(*) AS opportunities, avg(abs(spread_pct)) AS avg_abs_pct
FROM dated
LEFT JOIN {{common_symbols}} shared USING (run_id, symbol)
GROUP BY ALL
