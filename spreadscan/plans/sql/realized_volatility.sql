SELECT exchange, symbol, bucket::DATE AS date, count(log_return) AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility, max((peak - price) / peak) AS max_drawdown
FROM (SELECT *, max(price) OVER (PARTITION BY exchange, symbol, bucket::DATE ORDER BY bucket) AS peak FROM {{half_minute_returns}})
GROUP BY ALL
