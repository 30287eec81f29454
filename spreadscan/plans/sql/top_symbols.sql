SELECT (row_number() OVER (ORDER BY avg_pct DESC, symbol))::INTEGER AS place, *
FROM {{symbol_stats}}
WHERE spread_count > 0
QUALIFY place <= 20
