SELECT symbol, avg(spread_pct) AS avg_pct, max(spread_pct) AS max_pct, min(spread_pct) AS min_pct,
       count(spread_pct) AS spread_count
FROM {{detect_spreads}}
GROUP BY symbol
