SELECT seq_left, seq_right, symbol, exchange_left, exchange_right, buy_exchange, sell_exchange FROM {{detect_spreads}}
