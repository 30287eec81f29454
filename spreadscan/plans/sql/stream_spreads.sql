SELECT seq_left, seq_right, symbol, exchange_left, price_left_krw, exchange_right, price_right_krw,
       spread_krw, spread_pct, buy_exchange, sell_exchange, timestamp
FROM {{standard_spreads}}
WHERE abs(spread_pct) >= 1
