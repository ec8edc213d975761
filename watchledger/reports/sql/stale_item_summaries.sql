-- The stored summaries that disagree with the log.
SELECT s.id AS state_id, s.account_id, s.guid, s.view_count, count(*) AS actual_count,
       s.last_viewed_at, max(v.viewed_at) AS actual_last,
       coalesce(s.view_count <> actual_count, false) AS count_stale,
       s.last_viewed_at IS DISTINCT FROM actual_last AS time_stale
FROM item_state s JOIN server_views v ON v.account_id = s.account_id AND v.guid = s.guid
GROUP BY s.id, s.account_id, s.guid, s.view_count, s.last_viewed_at
HAVING count_stale OR time_stale
