-- Every play in its account's own zone.
-- uses: stored_plays
WITH zones AS (
    SELECT account_id, time_zone FROM server_accounts
    WHERE time_zone = 'UTC'
        OR time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%')
)
SELECT kind, history_id, account_id, coalesce(time_zone, 'America/New_York') AS zone_name,
       timezone(zone_name, timezone('UTC', watched_at)) AS local_at,
       date_diff('second', watched_at, local_at) AS utc_offset_seconds,
       date_diff('second', history_at, local_at) AS shift_seconds
FROM stored_plays LEFT JOIN zones USING (account_id)
