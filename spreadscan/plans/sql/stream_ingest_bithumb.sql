SELECT * FROM {{stream_ingest}} WHERE exchange = 'bithumb'
