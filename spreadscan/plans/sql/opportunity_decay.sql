WITH quotes AS (
    SELECT exchange, symbol, timestamp, arg_max(krw, seq) AS krw FROM {{usable_ticks}} GROUP BY ALL
), checks AS (
    SELECT *, timestamp + to_seconds(delay_seconds) AS checked_at
    FROM (SELECT *, unnest([3, 10, 60]) AS delay_seconds FROM {{standard_spreads}} WHERE abs(spread_pct) >= 1)
)
SELECT c.symbol, exchange_left, exchange_right, delay_seconds, count(*) AS opportunities,
       count(*) FILTER ((l.krw - r.krw) / r.krw * 100 * sign(spread_pct) >= 1) AS still_open
FROM checks c
ASOF LEFT JOIN quotes l ON l.symbol = c.symbol AND l.exchange = exchange_left AND checked_at >= l.timestamp
ASOF LEFT JOIN quotes r ON r.symbol = c.symbol AND r.exchange = exchange_right AND checked_at >= r.timestamp
GROUP BY ALL
