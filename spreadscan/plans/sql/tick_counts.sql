SELECT exchange, currency, first_seq, (row_number() OVER (ORDER BY first_seq))::INTEGER AS appearance,
       tick_count, (SELECT count(*) FROM ticks) AS total_ticks
FROM {{exchange_currencies}}
