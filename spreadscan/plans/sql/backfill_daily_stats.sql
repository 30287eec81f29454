WITH changes AS (WITH ticks AS {{normalize_ticks}} FROM {{price_changes}}),
     ticks AS (FROM changes),
     stored_opportunities AS {{gold_opportunities}}
SELECT * FROM {{daily_stats}}
