SELECT * EXCLUDE (previous_price) FROM {{stream_price_changes}}
