WITH subscribed AS (
    SELECT exchange, symbol FROM {{build_subscriptions}} QUALIFY run_id = max(run_id) OVER ()
), ticks AS (
    SELECT * FROM {{normalize_ticks}} parsed SEMI JOIN subscribed USING (exchange, symbol)
)
SELECT seq, 'crypto-prices-' || exchange AS topic, nullif(symbol, '') AS record_key, * EXCLUDE (seq)
FROM {{price_changes}}
