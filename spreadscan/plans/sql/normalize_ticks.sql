SELECT seq, exchange, symbol, price, currency, timestamp FROM {{parsed_frames}} WHERE price IS NOT NULL
