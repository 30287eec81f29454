SELECT run_id, symbol FROM {{build_subscriptions}} WHERE exchange = 'bithumb'
