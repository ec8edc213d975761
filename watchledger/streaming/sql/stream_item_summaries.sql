-- Each account's view count and last-viewed time per item.
SELECT account_id, guid, count(*) AS view_count, max(viewed_at) AS last_viewed_at
FROM server_views WHERE account_id IS NOT NULL AND guid IS NOT NULL GROUP BY ALL
