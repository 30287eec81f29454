WITH starts AS (SELECT started_at, max(run_id) AS run_id FROM {{decided_runs}} GROUP BY started_at)
SELECT dated.*
FROM (SELECT ticks.*, run_id FROM ticks ASOF JOIN starts ON timestamp >= started_at) dated
JOIN {{build_subscriptions}} subscribed USING (run_id, exchange, symbol)
