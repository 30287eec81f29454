SELECT run_id, symbol FROM {{listed_symbols}} WHERE exchange = 'binance'
