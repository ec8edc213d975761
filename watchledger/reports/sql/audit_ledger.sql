-- The pairs that have gone bad.
-- uses: link_candidates, stored_plays
FROM (
    SELECT l.view_id, l.history_id, l.account_id,
           p.history_id IS NULL AS play_missing,
           v.id IS NULL AS staged_missing,
           l.view_id NOT IN (SELECT id FROM server_views) AS server_missing,
           coalesce(p.account_id <> l.account_id OR v.account_id <> l.account_id, false)
               AS account_mismatch,
           NOT play_missing AND NOT staged_missing AND c.view_id IS NULL AS unlinked
    FROM pair_ledger l
    LEFT JOIN stored_plays p ON p.history_id = l.history_id
    LEFT JOIN staged_views v ON v.id = l.view_id
    LEFT JOIN link_candidates c ON c.view_id = l.view_id AND c.history_id = l.history_id
)
WHERE play_missing OR staged_missing OR server_missing OR account_mismatch OR unlinked
