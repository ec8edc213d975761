-- Responses and failures in one-hour windows that start every quarter of an hour.
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - back * INTERVAL 15 MINUTE AS window_start,
       kind,
       count(*) AS responses,
       count(*) FILTER (http_status <> 200) AS failed_responses,
       count(*) FILTER (http_status IN (401, 403)) AS auth_failures,
       count(*) FILTER (http_status = 200 AND coalesce(body, '') = '') AS empty_bodies,
       failed_responses / responses AS failure_rate
FROM (SELECT DISTINCT * FROM history_pages), range(4) AS quarters(back)
GROUP BY window_start, kind
