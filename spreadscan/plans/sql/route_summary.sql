SELECT symbol, buy_exchange, sell_exchange, hour_of_day, count(*) AS opportunity_count,
       count(DISTINCT detected_at::DATE) AS active_days, avg(spread_pct) AS avg_spread_pct, max(spread_pct) AS max_spread_pct
FROM (SELECT *, hour(detected_at)::INTEGER AS hour_of_day FROM stored_opportunities)
GROUP BY CUBE (symbol, (buy_exchange, sell_exchange), hour_of_day)
HAVING count(*) > 0
