SELECT seq_left, seq_right, symbol, exchange_left, exchange_right, timestamp AS timestamp_left, timestamp_right, spread_pct
FROM {{standard_candidates}}
WHERE distance <= 3
