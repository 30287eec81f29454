-- The mean is taken in ten-thousandths, so that it is rounded only once.
SELECT symbol, date, ((sign(units) * ((2 * abs(units) + n) // (2 * n)))::BIGINT * 0.0001)::DECIMAL(8, 4) AS avg_spread_pct,
       max_spread_pct, min_spread_pct, n::INTEGER AS opportunity_count
FROM (
    SELECT symbol, detected_at::DATE AS date, sum((spread_pct * 10000)::BIGINT) AS units, count(*) AS n,
           max(spread_pct) AS max_spread_pct, min(spread_pct) AS min_spread_pct
    FROM stored_opportunities
    GROUP BY ALL
)
