SELECT symbol, exchange_left, exchange_right, count(*) AS matches, median(price_left_krw / price_right_krw) AS median_ratio,
       matches >= 5 AND (median_ratio > 2 OR median_ratio < 0.5) AS suspect
FROM {{standard_spreads}}
GROUP BY symbol, exchange_left, exchange_right
