WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bucket_start) AS n FROM {{premium_series}}
), smoothed AS (
    SELECT *, premium_pct AS smoothed_pct FROM numbered WHERE n = 1
    UNION ALL
    SELECT p.*, 0.2 * p.premium_pct + 0.8 * smoothed_pct FROM smoothed s JOIN numbered p ON p.symbol = s.symbol AND p.n = s.n + 1
)
SELECT * EXCLUDE (n), coalesce(
    last_value(CASE WHEN abs(smoothed_pct) >= 1 THEN true WHEN abs(smoothed_pct) < 0.5 THEN false END IGNORE NULLS)
        OVER (PARTITION BY symbol ORDER BY n),
    false) AS signal_on
FROM smoothed
