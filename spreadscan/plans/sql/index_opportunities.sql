SELECT id, detected_at::DATE AS date, symbol,
       row_number() OVER (PARTITION BY detected_at::DATE, symbol ORDER BY detected_at, id) AS place,
       * EXCLUDE (id, symbol)
FROM stored_opportunities
