SELECT *
FROM (VALUES ('upbit', 'binance'), ('bithumb', 'binance'), ('upbit', 'bithumb')) pairs(exchange_left, exchange_right)
