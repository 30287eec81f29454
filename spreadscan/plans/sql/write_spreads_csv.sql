SELECT * EXCLUDE (seq_left, seq_right) REPLACE (nullif(symbol, '') AS symbol, date_trunc('second', timestamp) AS timestamp)
FROM {{detect_spreads}}
