SELECT (row_number() OVER (ORDER BY abs(spread_pct) DESC, symbol, exchange_left, exchange_right, seq_left))::INTEGER AS place,
       seq_left, symbol, buy_exchange, sell_exchange, abs(spread_pct) AS abs_spread_pct, abs(spread_krw) AS abs_spread_krw
FROM {{detect_spreads}}
WHERE abs(spread_pct) >= 1
QUALIFY place <= 10
