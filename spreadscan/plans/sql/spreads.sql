SELECT seq_left, seq_right, symbol, exchange_left, exchange_right, spread_krw, spread_pct, abs(spread_pct) AS abs_spread_pct
FROM {{detect_spreads}}
