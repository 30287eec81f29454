SELECT * FROM {{normalize_ticks}} WHERE exchange = 'binance'
