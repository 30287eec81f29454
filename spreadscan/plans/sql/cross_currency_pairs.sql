SELECT exchange_left, exchange_right FROM {{exchange_pairs}} WHERE pair_kind = 'cross_currency'
