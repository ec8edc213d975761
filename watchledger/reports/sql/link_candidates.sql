-- Each staged view with every play of its account and link.
-- uses: guid_links, play_links
SELECT v.id AS view_id, p.history_id, v.account_id, v.guid, p.web_id, v.grandparent_title, v.title,
       p.season_number, p.episode_number, v.viewed_at, p.history_at,
       date_diff('second', v.viewed_at, p.history_at) AS time_diff
FROM staged_views v
LEFT JOIN guid_links g ON g.guid = v.guid
LEFT JOIN play_links p ON p.account_id = v.account_id AND p.link = g.link
