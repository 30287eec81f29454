WITH cache AS {{refresh_rate_cache}},
     exchange_rates AS (SELECT *, source_id AS id FROM cache),
     spreads AS {{rated_spreads}},
     stored_opportunities AS {{stored_form}}
SELECT * EXCLUDE (action, stored_id) FROM {{upsert_daily_stats}}
