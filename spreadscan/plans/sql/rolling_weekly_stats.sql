SELECT symbol, date, count(*) FILTER (detected_at::DATE = date) AS day_count, count(*) AS week_count,
       avg(spread_pct) AS week_avg_pct, max(spread_pct) AS week_max_pct,
       (rank() OVER (PARTITION BY date ORDER BY count(*) DESC))::INTEGER AS place
FROM (SELECT *, detected_at::DATE + unnest([0, 1, 2, 3, 4, 5, 6]) AS date FROM stored_opportunities)
WHERE date <= (SELECT max(detected_at)::DATE FROM stored_opportunities)
GROUP BY symbol, date
