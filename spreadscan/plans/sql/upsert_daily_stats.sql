WITH computed AS {{daily_stats}}
SELECT computed.*, CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS action, id AS stored_id
FROM computed LEFT JOIN stored_daily_stats USING (symbol, date)
UNION ALL
SELECT * EXCLUDE (id), 'kept', id
FROM stored_daily_stats ANTI JOIN computed USING (symbol, date)
