-- The servers in use and the repair work that waits for them.
-- uses: time_corrections, purgeable_views
SELECT server_id, count(*) AS sessions, min(started_at) AS busy_since,
       (SELECT count(*) FROM server_accounts a WHERE a.server_id = s.server_id) AS accounts,
       (SELECT count(*) FROM server_views v
        JOIN server_accounts a ON a.account_id = v.account_id
        JOIN time_corrections c ON c.view_id = v.id
        WHERE a.server_id = s.server_id AND c.history_at IS DISTINCT FROM v.viewed_at)
            AS corrections_waiting,
       (SELECT count(*) FROM purgeable_views JOIN server_accounts a USING (account_id)
        WHERE a.server_id = s.server_id) AS deletions_waiting
FROM server_sessions s GROUP BY server_id
