WITH board AS (
    SELECT exchange, symbol, seq, timestamp, price, krw AS price_krw, count(*) OVER (PARTITION BY exchange, symbol) AS updates
    FROM {{usable_ticks}}
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol ORDER BY timestamp DESC, seq DESC) = 1
)
SELECT board.*, (board.price_krw - base.price_krw) / base.price_krw * 100 AS premium_pct
FROM board
LEFT JOIN board base ON base.symbol = board.symbol AND base.exchange = 'binance' AND board.exchange <> 'binance'
