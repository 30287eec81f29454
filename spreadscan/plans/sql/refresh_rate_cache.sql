SELECT 'cached' AS origin, id AS source_id, base_currency, target_currency, rate, fetched_at
FROM exchange_rates
UNION ALL
SELECT 'fetched', max(response_id), 'USD', 'KRW', arg_max(rate, response_id), fetched_at
FROM (
    SELECT response_id, date_trunc('second', fetched_at) AS fetched_at, try_cast(offered AS DECIMAL(15, 6)) AS rate
    FROM {{offered_rates}}
)
WHERE rate > 0
  AND fetched_at NOT IN (SELECT fetched_at FROM exchange_rates WHERE base_currency = 'USD' AND target_currency = 'KRW')
GROUP BY fetched_at
