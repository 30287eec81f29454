SELECT seq_left, symbol, exchange_left, exchange_right, timestamp, spread_pct, count(*) OVER history AS history_count,
       (spread_pct - avg(spread_pct) OVER history) / stddev_samp(spread_pct) OVER history AS z_score
FROM {{standard_spreads}}
WINDOW history AS (
    PARTITION BY symbol, exchange_left, exchange_right
    ORDER BY epoch_us(timestamp) RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 10 AND stddev_samp(spread_pct) OVER history > 0.001 AND abs(z_score) >= 3
