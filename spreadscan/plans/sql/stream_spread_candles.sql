SELECT symbol, exchange_left, exchange_right, date_trunc('minute', timestamp) AS minute_start,
       first(spread_pct ORDER BY timestamp, seq_left) AS open_pct, max(spread_pct) AS high_pct,
       min(spread_pct) AS low_pct, last(spread_pct ORDER BY timestamp, seq_left) AS close_pct,
       count(*) AS matches, count(*) FILTER (abs(spread_pct) >= 1) AS opportunities
FROM {{standard_spreads}}
GROUP BY ALL
