-- The bursts of one device, at most five seconds between views, that span three items or more.
WITH marked AS (
    SELECT *, coalesce(date_diff('second', lag(viewed_at) OVER device, viewed_at) > 5, true)
        AS opens
    FROM server_views WHERE account_id IS NOT NULL AND viewed_at IS NOT NULL
    WINDOW device AS (PARTITION BY account_id, device_id ORDER BY viewed_at, id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY account_id, device_id ORDER BY viewed_at, id)
        AS burst
    FROM marked
)
SELECT min(id) AS first_view_id, account_id, device_id, min(viewed_at) AS started_at,
       max(viewed_at) AS ended_at, count(*) AS view_count, count(DISTINCT guid) AS distinct_guids
FROM numbered GROUP BY account_id, device_id, burst HAVING distinct_guids >= 3
