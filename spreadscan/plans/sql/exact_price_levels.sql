SELECT resolution, exchange, symbol, date_trunc(resolution, timestamp)::DATE AS period_start,
       count(*) AS tick_count, count(DISTINCT price) AS price_levels
FROM (SELECT *, unnest(['day', 'week']) AS resolution FROM {{usable_ticks}})
GROUP BY ALL
