-- Each response with the text of its KRW rate, if that is a JSON number.
SELECT response_id, fetched_at,
       CASE WHEN json_type(body, '$.rates.KRW') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN body ->> '$.rates.KRW' END AS offered
FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END AS body FROM rate_responses)
