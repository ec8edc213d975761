-- The pairs that can never be right again.
-- uses: audit_ledger
SELECT view_id, history_id, account_id,
       if(play_missing, 'play_gone', if(server_missing, 'view_gone', 'unlinked')) AS reason
FROM audit_ledger WHERE play_missing OR server_missing OR unlinked
