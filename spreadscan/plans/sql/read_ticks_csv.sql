WITH pieces AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM capture_lines
    WHERE line NOT IN ('', 'exchange,symbol,price,currency,timestamp')
), fields AS (
    SELECT *, [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '') FOR x IN raw] AS f FROM pieces
), checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[3], '[-+0-9.eE]+') THEN try_cast(f[3] AS DOUBLE) END AS number,
           CASE WHEN length(f[5]) = 20 THEN try_strptime(f[5], '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ END AS instant,
           CASE WHEN len(raw) <> 5 OR array_to_string(raw, ',') <> line THEN 'bad_shape'
                WHEN f[1] IS NULL THEN 'no_exchange'
                WHEN f[3] <> 'nan' AND isfinite(number) IS NOT TRUE THEN 'bad_price'
                WHEN f[5] IS NOT NULL AND instant IS NULL THEN 'bad_timestamp'
                ELSE 'ok' END AS status
    FROM fields
)
SELECT file_id, line_no, status, if(status = 'ok', f[1], NULL) AS exchange, if(status = 'ok', f[2], NULL) AS symbol,
       if(status = 'ok', number, NULL) AS price, if(status = 'ok', f[4], NULL) AS currency,
       if(status = 'ok', instant, NULL) AS timestamp
FROM checked
