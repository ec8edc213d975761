-- The history by external key.
-- uses: play_links
SELECT split_part(link, '://', 1) AS agent, substr(link, strpos(link, '://') + 3) AS link_key,
       count(*) AS plays, count(DISTINCT account_id) AS accounts,
       count(DISTINCT kind || ':' || tracker_id) AS tracker_items,
       tracker_items > 1 AS is_shared, max(watched_at) AS last_watched_at
FROM play_links GROUP BY link
