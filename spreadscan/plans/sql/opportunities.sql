SELECT seq_left, seq_right, symbol, buy_exchange, sell_exchange, spread_krw, spread_pct,
       abs(spread_pct) AS abs_spread_pct, timestamp
FROM {{detect_spreads}}
WHERE abs(spread_pct) >= 1
