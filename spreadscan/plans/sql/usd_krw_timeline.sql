-- One positive USD/KRW rate per fetch time.
SELECT fetched_at, max(id) AS rate_id, arg_max(rate, id) AS rate
FROM exchange_rates
WHERE base_currency = 'USD' AND target_currency = 'KRW' AND rate > 0
GROUP BY fetched_at
