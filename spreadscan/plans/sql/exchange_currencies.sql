SELECT exchange, arg_min_null(currency, seq) AS currency, min(seq) AS first_seq, count(*) AS tick_count
FROM ticks
GROUP BY exchange
