SELECT response_id, fetched_at, coalesce(offered::DOUBLE, 1370) AS usd_krw, offered IS NULL AS used_fallback
FROM {{offered_rates}}
