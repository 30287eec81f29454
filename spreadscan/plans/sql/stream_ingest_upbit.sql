SELECT * FROM {{stream_ingest}} WHERE exchange = 'upbit'
