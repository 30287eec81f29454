SELECT *
FROM {{ticks_to_krw}}
WHERE seq IN (SELECT seq FROM {{usable_ticks}} WHERE currency IS DISTINCT FROM 'KRW')
