WITH local AS (SELECT * REPLACE (detected_at + INTERVAL 9 HOUR AS detected_at) FROM stored_opportunities)
SELECT * FROM (WITH stored_opportunities AS (FROM local) FROM {{daily_stats}})
