WITH around AS (
    SELECT *, list({'micros': epoch_us(timestamp), 'price': price}) OVER (
        PARTITION BY exchange, symbol ORDER BY timestamp, seq
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS others
    FROM {{usable_ticks}}
), near AS (
    SELECT *, [other.price FOR other IN others IF abs(other.micros - epoch_us(timestamp)) <= 60000000] AS prices FROM around
)
SELECT seq, exchange, symbol, timestamp, price, list_median(prices) AS median_price, len(prices)::INTEGER AS neighbours
FROM near
WHERE neighbours >= 3 AND (price > 1.2 * median_price OR price < 0.8 * median_price)
