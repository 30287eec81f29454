SELECT 1370::DOUBLE AS usd_krw, 3 AS tolerance_seconds, (SELECT count(*) FROM ticks) AS total_ticks,
       count(*) AS total_matches, count(*) FILTER (abs(spread_pct) >= 1) AS total_opportunities
FROM {{detect_spreads}}
