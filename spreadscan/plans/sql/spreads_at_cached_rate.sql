SELECT seq_left, seq_right, symbol, exchange_left, exchange_right, usd_krw, spread_pct, fixed_rate_pct,
       (abs(spread_pct) >= 1) <> (abs(fixed_rate_pct) >= 1) AS verdict_differs
FROM {{rated_spreads}}
