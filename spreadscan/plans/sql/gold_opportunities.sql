WITH spreads AS (SELECT *, 1370 AS usd_krw FROM {{detect_spreads}})
SELECT * FROM {{stored_form}}
