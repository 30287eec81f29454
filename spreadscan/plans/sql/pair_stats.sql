SELECT exchange_left, exchange_right, pair_kind, count(seq_left) AS matches, avg(spread_pct) AS avg_pct
FROM {{exchange_pairs}} pairs
LEFT JOIN {{detect_spreads}} spreads USING (exchange_left, exchange_right)
GROUP BY ALL
