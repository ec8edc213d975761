-- Per synced account, how much of each log is staged and paired.
-- uses: stored_plays, purgeable_views
WITH views AS (FROM server_views WHERE library_section_id IN (1, 2)),
counted AS (
    SELECT account_id,
           (SELECT count(*) FROM stored_plays WHERE account_id = a.account_id) AS plays,
           (SELECT count(*) FROM stored_plays p SEMI JOIN pair_ledger USING (history_id)
            WHERE p.account_id = a.account_id) AS plays_paired,
           (SELECT count(*) FROM views WHERE account_id = a.account_id) AS server_view_count,
           (SELECT count(*) FROM views v SEMI JOIN staged_views USING (id)
            WHERE v.account_id = a.account_id) AS views_staged,
           (SELECT count(*) FROM purgeable_views WHERE account_id = a.account_id) AS views_unpaired
    FROM server_accounts a WHERE sync_enabled = 1
)
SELECT *, views_unpaired / nullif(server_view_count, 0) AS purge_share,
       (SELECT max(date_added) FROM pair_ledger WHERE account_id = c.account_id) AS last_paired_at
FROM counted c
