SELECT run_id, symbol, sort_position FROM {{common_symbols}} WHERE in_universe
