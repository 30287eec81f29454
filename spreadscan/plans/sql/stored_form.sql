-- The rows of the opportunity table for a relation "spreads" that also has "usd_krw".
-- Casting through text rounds a double's shortest decimal form.
SELECT *
FROM (
    SELECT seq_left, seq_right, symbol, buy_exchange,
           try_cast(least(price_left_krw, price_right_krw)::VARCHAR AS DECIMAL(20, 2)) AS buy_price_krw, sell_exchange,
           try_cast(greatest(price_left_krw, price_right_krw)::VARCHAR AS DECIMAL(20, 2)) AS sell_price_krw,
           try_cast(abs(spread_krw)::VARCHAR AS DECIMAL(20, 2)) AS spread_krw,
           try_cast(abs(spread_pct)::VARCHAR AS DECIMAL(8, 4)) AS spread_pct,
           usd_krw::VARCHAR::DECIMAL(15, 6) AS exchange_rate, timestamp AS detected_at
    FROM spreads
    WHERE abs(spreads.spread_pct) >= 1
)
WHERE COLUMNS(*) IS NOT NULL AND greatest(length(symbol), length(buy_exchange), length(sell_exchange)) <= 20
