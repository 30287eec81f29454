SELECT * EXCLUDE (data) FROM {{stream_relay}} WHERE status <> 'undecodable'
