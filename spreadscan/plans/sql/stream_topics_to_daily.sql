WITH ticks AS (SELECT record_id AS seq, exchange, symbol, price, currency, timestamp FROM {{read_tick_records}}),
     spreads AS {{rated_spreads}},
     stored_opportunities AS MATERIALIZED (
         SELECT row_number() OVER (ORDER BY detected_at, seq_left, seq_right) AS id, * FROM {{stored_form}}
     ),
     raised AS (SELECT symbol, detected_at::DATE AS date, count(*) AS n FROM {{stream_alerts}} GROUP BY ALL)
SELECT days.*, coalesce(n, 0) AS alerts FROM {{daily_stats}} days LEFT JOIN raised USING (symbol, date)
