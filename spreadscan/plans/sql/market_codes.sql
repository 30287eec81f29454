SELECT * FROM {{build_subscriptions}} QUALIFY run_id = max(run_id) OVER ()
