-- The items whose backfilled views can never pair, by reason.
-- uses: backfill_actions, guid_links, play_links
SELECT a.item_id,
       CASE WHEN s.sync_enabled IS DISTINCT FROM 1 THEN 'account'
            WHEN a.library_section_id NOT IN (1, 2) THEN 'section'
            WHEN p.link IS NULL THEN 'guid'
            WHEN p.watched_at IS NULL THEN 'no_time' END AS reason,
       a.guid, count(*) AS actions, count(DISTINCT a.account_id) AS accounts
FROM backfill_actions a
LEFT JOIN server_accounts s ON s.account_id = a.account_id
LEFT JOIN guid_links g ON g.guid = a.guid
LEFT JOIN play_links p ON p.history_id = a.history_id AND p.link = g.link
WHERE reason IS NOT NULL
GROUP BY ALL
