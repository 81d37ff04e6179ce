-- One failure record per failed fetch, with whether a later fetch succeeded.
WITH ok AS (
    SELECT request_day, max(fetched_at) AS last_ok FROM case_feed
    WHERE result_code = '00' AND items IS NOT NULL GROUP BY request_day
)
SELECT f.request_day, f.fetched_at, f.result_code, coalesce(ok.last_ok > f.fetched_at, false) AS recovered,
       json_object('status', 'failed', 'day', strftime(f.request_day, '%Y-%m-%d'), 'code', f.result_code)::VARCHAR AS record
FROM case_feed f LEFT JOIN ok ON f.request_day = ok.request_day
WHERE f.result_code IS DISTINCT FROM '00' OR f.items IS NULL
