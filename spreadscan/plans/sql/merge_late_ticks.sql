WITH punctual AS (
    SELECT * EXCLUDE (krw)
    FROM {{usable_ticks}}
    QUALIFY epoch_us(max(timestamp) OVER (ORDER BY seq)) - epoch_us(timestamp) <= 10000000
), first_load AS (
    WITH ticks AS (FROM punctual) FROM {{standard_spreads}}
)
SELECT seq_left, exchange_right, corrected.symbol,
       CASE WHEN first_load.seq_right IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       first_load.seq_right AS old_seq_right, corrected.seq_right, corrected.spread_pct
FROM {{standard_spreads}} corrected
LEFT JOIN first_load USING (seq_left, exchange_right)
WHERE corrected.seq_right IS DISTINCT FROM first_load.seq_right
