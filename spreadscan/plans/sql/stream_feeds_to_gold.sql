WITH published AS {{stream_ingest}}, ticks AS (FROM published), spreads AS {{rated_spreads}}
SELECT * FROM {{stored_form}}
