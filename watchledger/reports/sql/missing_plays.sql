-- The unpaired plays that are not ignored and that no unpaired view links to.
-- uses: stored_plays, ignored_plays, link_candidates
SELECT kind, history_id, account_id, primary_token, tmdb_token, watched_at
FROM stored_plays
ANTI JOIN ignored_plays USING (history_id)
ANTI JOIN pair_ledger USING (history_id)
ANTI JOIN (FROM link_candidates ANTI JOIN pair_ledger USING (view_id)) USING (history_id)
