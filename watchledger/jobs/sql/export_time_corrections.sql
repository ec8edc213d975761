-- The wrong and the right time of each wrongly dated view, as text.
-- uses: time_corrections
SELECT view_id, history_id, account_id,
       strftime(viewed_at, '%Y-%m-%d %H:%M:%S') AS old_time,
       strftime(history_at, '%Y-%m-%d %H:%M:%S') AS new_time,
       time_diff
FROM time_corrections
