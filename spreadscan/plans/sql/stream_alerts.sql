WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, buy_exchange, sell_exchange ORDER BY id) AS n
    FROM stored_opportunities
    WHERE spread_pct >= 1
), raised AS (
    SELECT id, 0::BIGINT AS suppressed_before FROM numbered WHERE n = 1
    UNION ALL
    SELECT min(later.id), min(later.n) - alert.n - 1
    FROM raised
    JOIN numbered alert USING (id)
    JOIN numbered later USING (symbol, buy_exchange, sell_exchange)
    WHERE later.n > alert.n AND epoch_us(later.detected_at) >= epoch_us(alert.detected_at) + 300000000
    GROUP BY alert.id, alert.n
)
SELECT id, symbol, buy_exchange, sell_exchange, spread_pct, detected_at, suppressed_before
FROM raised JOIN numbered USING (id)
