SELECT base_currency, target_currency, id, rate, fetched_at
FROM exchange_rates
QUALIFY row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY fetched_at DESC, id DESC) = 1
