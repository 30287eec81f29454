WITH RECURSIVE sound AS (
    SELECT * FROM exchange_rates WHERE rate > 0 AND base_currency <> target_currency
), daily AS (
    SELECT date, base_currency, target_currency, last(rate::DOUBLE ORDER BY fetched_at, id) AS rate
    FROM (SELECT DISTINCT fetched_at::DATE AS date FROM sound) dates
    JOIN sound ON fetched_at::DATE <= date
    GROUP BY ALL
), steps AS (
    SELECT date, base_currency AS source, target_currency AS target, rate FROM daily
    UNION ALL
    SELECT date, target_currency, base_currency, 1 / rate FROM daily
), chains AS (
    SELECT DISTINCT date, ['KRW'] AS path, 1::DOUBLE AS worth FROM daily
    UNION ALL
    SELECT c.date, list_append(path, source), worth * rate
    FROM chains c JOIN steps ON steps.date = c.date AND target = path[-1]
    WHERE NOT list_contains(path, source)
)
SELECT date, path[-1] AS currency, (len(path) - 1)::INTEGER AS hops, worth AS krw_per_unit
FROM chains
WHERE len(path) > 1
QUALIFY row_number() OVER (PARTITION BY date, currency ORDER BY hops, worth DESC) = 1
