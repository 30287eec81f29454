SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY detected_at DESC, id DESC))::INTEGER AS place,
       id, buy_exchange, sell_exchange, spread_krw, spread_pct, detected_at, copies
FROM (SELECT * EXCLUDE (id), min(id) AS id, count(*) AS copies FROM stored_opportunities GROUP BY ALL)
QUALIFY place <= 10
