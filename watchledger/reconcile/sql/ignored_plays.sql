-- The episode plays that their account's ignore list covers, and why.
SELECT e.id AS history_id, e.account_id, e.show_tracker,
       CASE WHEN bool_or(lower(i.tvdb) = lower(e.show_tvdb)) THEN 'listed'
            WHEN e.show_tvdb IS NULL THEN 'no_tvdb'
            WHEN bool_or(i.tvdb IS NULL) THEN 'null_entry' END AS cause
FROM history_episodes e
JOIN ignored_shows i ON i.account_id = e.account_id AND i.enabled = 1
GROUP BY e.id, e.account_id, e.show_tracker, e.show_tvdb
HAVING cause IS NOT NULL
