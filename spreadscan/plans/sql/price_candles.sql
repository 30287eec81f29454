SELECT resolution, exchange, symbol, date_trunc(resolution, timestamp) AS period_start,
       first(price ORDER BY timestamp, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY timestamp, seq) AS close_price, count(*) AS tick_count
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM {{usable_ticks}})
GROUP BY ALL
