WITH exchanges AS {{exchange_currencies}}
SELECT l.exchange AS exchange_left, r.exchange AS exchange_right,
       CASE WHEN r.currency = 'USDT' THEN 'cross_currency' ELSE 'domestic' END AS pair_kind
FROM exchanges l
JOIN exchanges r ON r.currency = 'USDT' OR (r.currency = 'KRW' AND r.first_seq > l.first_seq)
WHERE l.currency = 'KRW'
