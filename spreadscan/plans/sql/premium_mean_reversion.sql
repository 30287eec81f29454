WITH premiums AS {{premium_series}}
SELECT x.symbol, count(*) AS observations, regr_slope(y.premium_pct, x.premium_pct) AS slope,
       regr_intercept(y.premium_pct, x.premium_pct) AS intercept,
       CASE WHEN slope > 0 AND slope < 0.999 THEN intercept / (1 - slope) END AS long_run_pct,
       CASE WHEN slope > 0 AND slope < 0.999 THEN 10 * ln(0.5) / ln(slope) END AS half_life_seconds
FROM premiums x JOIN premiums y ON y.symbol = x.symbol AND y.bucket_start = x.bucket_start + INTERVAL 10 SECOND
GROUP BY x.symbol
HAVING count(*) >= 10 AND count(DISTINCT x.premium_pct) > 1
